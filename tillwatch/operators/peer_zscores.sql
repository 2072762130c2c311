-- needs: employee_monthly_features
-- Each employee-month's rates standardised against its store.
SELECT employee_id, year_month, store_id,
    (refund_rate - avg(refund_rate) OVER s) / CASE WHEN coalesce(stddev_samp(refund_rate) OVER s, 0.0) < 0.000001 THEN 0.000001 ELSE coalesce(stddev_samp(refund_rate) OVER s, 0.0) END AS refund_rate_zscore,
    (void_rate - avg(void_rate) OVER s) / CASE WHEN coalesce(stddev_samp(void_rate) OVER s, 0.0) < 0.000001 THEN 0.000001 ELSE coalesce(stddev_samp(void_rate) OVER s, 0.0) END AS void_rate_zscore,
    (override_rate - avg(override_rate) OVER s) / CASE WHEN coalesce(stddev_samp(override_rate) OVER s, 0.0) < 0.000001 THEN 0.000001 ELSE coalesce(stddev_samp(override_rate) OVER s, 0.0) END AS override_rate_zscore,
    (avg_discount_pct - avg(avg_discount_pct) OVER s) / CASE WHEN coalesce(stddev_samp(avg_discount_pct) OVER s, 0.0) < 0.000001 THEN 0.000001 ELSE coalesce(stddev_samp(avg_discount_pct) OVER s, 0.0) END AS avg_discount_pct_zscore,
    (cash_rate - avg(cash_rate) OVER s) / CASE WHEN coalesce(stddev_samp(cash_rate) OVER s, 0.0) < 0.000001 THEN 0.000001 ELSE coalesce(stddev_samp(cash_rate) OVER s, 0.0) END AS cash_rate_zscore,
    (no_receipt_refund_rate - avg(no_receipt_refund_rate) OVER s) / CASE WHEN coalesce(stddev_samp(no_receipt_refund_rate) OVER s, 0.0) < 0.000001 THEN 0.000001 ELSE coalesce(stddev_samp(no_receipt_refund_rate) OVER s, 0.0) END AS no_receipt_refund_rate_zscore
FROM employee_monthly_features
WINDOW s AS (PARTITION BY store_id)
