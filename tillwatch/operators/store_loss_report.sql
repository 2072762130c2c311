-- Amounts per month at three levels.
WITH l AS (SELECT DISTINCT transaction_id, line_number, store_id, transaction_timestamp, final_price, discount_amount, refund_amount, receipt_provided,
        coalesce(refund_flag, 0) = 1 AS refund, coalesce(void_flag, 0) = 1 AS void
    FROM pos_transactions WHERE transaction_timestamp IS NOT NULL),
j AS (SELECT l.*, s.region, strftime(transaction_timestamp, '%Y-%m') AS year_month FROM l LEFT JOIN store_master s ON l.store_id = s.store_id)
SELECT CASE WHEN grouping(store_id) = 0 THEN 'store' WHEN grouping(region) = 0 THEN 'region' ELSE 'chain' END AS level, region, store_id, year_month,
    count(*) AS line_count,
    coalesce(sum(final_price) FILTER (WHERE NOT refund AND NOT void), 0.0) AS sales_value,
    coalesce(sum(discount_amount) FILTER (WHERE NOT refund AND NOT void), 0.0) AS discount_value,
    coalesce(sum(refund_amount) FILTER (WHERE refund), 0.0) AS refund_value,
    coalesce(sum(refund_amount) FILTER (WHERE refund AND receipt_provided = 0), 0.0) AS no_receipt_value,
    coalesce(sum(final_price) FILTER (WHERE void), 0.0) AS void_value
FROM j GROUP BY GROUPING SETS ((year_month, region, store_id), (year_month, region), (year_month))
