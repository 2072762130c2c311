-- needs: employee_risk_cluster_fallback
-- Per employee, its scored row of the latest month.
SELECT * FROM employee_risk_cluster_fallback
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY year_month DESC) = 1
