-- needs: processed_employee_features
-- Employee-months whose rate lies outside the global fences.
WITH long AS (
    SELECT employee_id, year_month, store_id, 'refund_rate' AS metric, refund_rate::DOUBLE AS value, refund_rate_zscore AS zscore, refund_rate_percentile AS percentile, refund_rate_outlier_z AS is_z, refund_rate_outlier_iqr AS is_iqr, refund_rate_outlier_pct AS is_pct FROM processed_employee_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'void_rate' AS metric, void_rate::DOUBLE AS value, void_rate_zscore AS zscore, void_rate_percentile AS percentile, void_rate_outlier_z AS is_z, void_rate_outlier_iqr AS is_iqr, void_rate_outlier_pct AS is_pct FROM processed_employee_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'override_rate' AS metric, override_rate::DOUBLE AS value, override_rate_zscore AS zscore, override_rate_percentile AS percentile, override_rate_outlier_z AS is_z, override_rate_outlier_iqr AS is_iqr, override_rate_outlier_pct AS is_pct FROM processed_employee_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'avg_discount_pct' AS metric, avg_discount_pct::DOUBLE AS value, avg_discount_pct_zscore AS zscore, avg_discount_pct_percentile AS percentile, avg_discount_pct_outlier_z AS is_z, avg_discount_pct_outlier_iqr AS is_iqr, avg_discount_pct_outlier_pct AS is_pct FROM processed_employee_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'cash_rate' AS metric, cash_rate::DOUBLE AS value, cash_rate_zscore AS zscore, cash_rate_percentile AS percentile, cash_rate_outlier_z AS is_z, cash_rate_outlier_iqr AS is_iqr, cash_rate_outlier_pct AS is_pct FROM processed_employee_features
    UNION ALL
    SELECT employee_id, year_month, store_id, 'no_receipt_refund_rate' AS metric, no_receipt_refund_rate::DOUBLE AS value, no_receipt_refund_rate_zscore AS zscore, no_receipt_refund_rate_percentile AS percentile, no_receipt_refund_rate_outlier_z AS is_z, no_receipt_refund_rate_outlier_iqr AS is_iqr, no_receipt_refund_rate_outlier_pct AS is_pct FROM processed_employee_features
)
SELECT employee_id, year_month, store_id, metric, value FROM long WHERE is_iqr = 1
