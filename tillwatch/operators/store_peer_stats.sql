-- needs: employee_monthly_features
-- Per store and metric: rows, mean and sample standard deviation over all months.
WITH long AS (
    SELECT employee_id, year_month, store_id, 'refund_rate' AS metric, refund_rate::DOUBLE AS value FROM employee_monthly_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'void_rate' AS metric, void_rate::DOUBLE AS value FROM employee_monthly_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'override_rate' AS metric, override_rate::DOUBLE AS value FROM employee_monthly_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'avg_discount_pct' AS metric, avg_discount_pct::DOUBLE AS value FROM employee_monthly_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'cash_rate' AS metric, cash_rate::DOUBLE AS value FROM employee_monthly_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'no_receipt_refund_rate' AS metric, no_receipt_refund_rate::DOUBLE AS value FROM employee_monthly_features
)
SELECT store_id, metric,
    CAST(count(*) AS BIGINT) AS row_count,
    avg(value) AS store_mean,
    coalesce(stddev_samp(value), 0.0) AS store_std
FROM long
GROUP BY store_id, metric
