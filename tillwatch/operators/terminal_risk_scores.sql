-- needs: terminal_monthly_features
-- Terminal-month score and band; bands close at 100, so higher scores have none.
WITH s AS (
    SELECT pos_terminal_id, store_id, year_month,
        100.0 * (20.0 * refund_rate + 20.0 * void_rate + 20.0 * override_rate + 40.0 * 0.0) AS risk_score,
        refund_rate, void_rate, override_rate, 0.0::DOUBLE AS high_risk_employee_ratio
    FROM terminal_monthly_features
)
SELECT *,
    CASE WHEN risk_score >= 0 AND risk_score < 70 THEN 'Monitor'
         WHEN risk_score >= 70 AND risk_score < 85 THEN 'Moderate'
         WHEN risk_score >= 85 AND risk_score < 100 THEN 'High' END AS risk_flag
FROM s
