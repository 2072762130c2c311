-- needs: employee_risk_cluster_fallback, best_alert_threshold
-- Bands rewritten with the tuned threshold, or kept when none is found.
SELECT r.employee_id, r.year_month, r.risk_score,
    CASE WHEN (SELECT count(*) FROM best_alert_threshold) = 0 THEN r.risk_flag
         WHEN r.risk_score >= (SELECT threshold FROM best_alert_threshold) THEN 'High'
         ELSE 'Monitor' END AS risk_flag
FROM employee_risk_cluster_fallback r
