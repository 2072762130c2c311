-- needs: processed_employee_features
-- min(|z|, 3) / 3 for refund, void and override rates, and the time anomaly.
SELECT employee_id, year_month,
    CASE WHEN abs(refund_rate_zscore) > 3 THEN 3.0 ELSE abs(refund_rate_zscore) END / 3.0 AS refund_anomaly,
    CASE WHEN abs(void_rate_zscore) > 3 THEN 3.0 ELSE abs(void_rate_zscore) END / 3.0 AS void_anomaly,
    CASE WHEN abs(override_rate_zscore) > 3 THEN 3.0 ELSE abs(override_rate_zscore) END / 3.0 AS override_anomaly,
    time_anomaly
FROM processed_employee_features
