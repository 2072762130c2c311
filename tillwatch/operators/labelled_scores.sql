-- needs: employee_risk_cluster_fallback, employee_months_with_labels
-- Fallback scores with each employee-month's outcome.
SELECT r.*, l.ground_truth, l.fraud_type
FROM employee_risk_cluster_fallback r JOIN employee_months_with_labels l USING (employee_id, year_month)
