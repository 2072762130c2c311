-- needs: employee_monthly_features
-- Exact global quartiles (linear interpolation) and 1.5 IQR fences per metric.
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
),
q AS (
    SELECT metric,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.75) AS q3
    FROM long WHERE value IS NOT NULL
    GROUP BY metric
)
SELECT metric, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
