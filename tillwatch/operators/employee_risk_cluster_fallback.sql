-- needs: processed_employee_features, latest_pattern_counts
-- Employee-month risk with the cluster component fixed at 0.5.
WITH c AS (
    SELECT *,
        0.3 * (CASE WHEN abs(refund_rate_zscore) > 3 THEN 3.0 ELSE abs(refund_rate_zscore) END / 3.0) AS w_refund,
        0.2 * (CASE WHEN abs(void_rate_zscore) > 3 THEN 3.0 ELSE abs(void_rate_zscore) END / 3.0) AS w_void,
        0.2 * (CASE WHEN abs(override_rate_zscore) > 3 THEN 3.0 ELSE abs(override_rate_zscore) END / 3.0) AS w_override,
        0.2 * 0.5 AS w_cluster,
        0.1 * time_anomaly AS w_time
    FROM processed_employee_features
),
s AS (
    SELECT *,
        100.0 * (w_refund + w_void + w_override + w_cluster + w_time) AS raw_score,
        greatest(w_refund, w_void, w_override, w_cluster, w_time) AS top
    FROM c
)
SELECT s.employee_id, s.year_month, s.store_id,
    coalesce(raw_score, 0.0) AS risk_score,
    s.refund_rate, s.void_rate, s.override_rate,
    coalesce(100.0 * s.refund_rate_percentile, 0.0) AS peer_percentile,
    CASE WHEN raw_score IS NULL THEN NULL WHEN raw_score >= 85 THEN 'High' WHEN raw_score >= 70 THEN 'Moderate' ELSE 'Monitor' END
        AS risk_flag,
    CASE WHEN raw_score IS NULL THEN NULL
         WHEN w_refund = top THEN 'refund' WHEN w_void = top THEN 'void' WHEN w_override = top THEN 'override'
         WHEN w_cluster = top THEN 'cluster' ELSE 'time' END AS reason_code,
    coalesce(l.high_discount_cash_count, 0) AS high_discount_cash_count,
    coalesce(l.refund_no_receipt_count, 0) AS refund_no_receipt_count
FROM s LEFT JOIN latest_pattern_counts l USING (employee_id)
