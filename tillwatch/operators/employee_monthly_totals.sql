-- Twelve additive measures per employee and month over distinct dated lines.
WITH lines AS (
    SELECT DISTINCT ON (transaction_id, line_number) *
    FROM pos_transactions
    WHERE employee_id IS NOT NULL AND transaction_timestamp IS NOT NULL
),
flagged AS (
    SELECT *,
        strftime(transaction_timestamp, '%Y-%m') AS year_month,
        CASE WHEN hour(transaction_timestamp) >= 20 THEN 1 ELSE 0 END AS is_late_night,
        CASE WHEN payment_type = 'Cash' THEN 1 ELSE 0 END AS is_cash,
        discount_amount / CASE WHEN item_price * quantity < 1 THEN 1.0 ELSE item_price * quantity END AS discount_pct
    FROM lines
)
SELECT
    employee_id,
    year_month,
    CAST(coalesce(sum(refund_flag), 0) AS BIGINT) AS refund_count,
    CAST(coalesce(sum(void_flag), 0) AS BIGINT) AS void_count,
    CAST(coalesce(sum(override_flag), 0) AS BIGINT) AS override_count,
    CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(is_cash) AS BIGINT) AS cash_count,
    CAST(count(*) FILTER (WHERE refund_flag = 1 AND receipt_provided = 0) AS BIGINT) AS refund_no_receipt_count,
    CAST(count(*) FILTER (WHERE discount_pct > 0.3::DOUBLE AND is_cash = 1) AS BIGINT) AS high_discount_cash_count,
    CAST(sum(is_late_night) AS BIGINT) AS late_night_count,
    CAST(count(*) FILTER (WHERE refund_flag = 1 AND item_price > 100.0::DOUBLE) AS BIGINT) AS high_risk_refund_count,
    coalesce(sum(discount_pct), 0.0)::DOUBLE AS sum_discount_pct,
    coalesce(sum(final_price), 0.0)::DOUBLE AS total_final_price,
    coalesce(sum(discount_amount), 0.0)::DOUBLE AS total_discount
FROM flagged
GROUP BY employee_id, year_month
