-- needs: employee_monthly_features
-- Each employee's investigation outcome on every feature month.
WITH best AS (
    SELECT employee_id, max(ground_truth) AS ground_truth FROM anomaly_employees GROUP BY employee_id
),
outcome AS (
    SELECT b.employee_id, b.ground_truth, min(a.fraud_type) AS fraud_type
    FROM best b JOIN anomaly_employees a ON a.employee_id = b.employee_id AND a.ground_truth = b.ground_truth
    GROUP BY b.employee_id, b.ground_truth
)
SELECT f.employee_id, f.year_month, CAST(coalesce(o.ground_truth, 0) AS INTEGER) AS ground_truth, o.fraud_type
FROM employee_monthly_features f LEFT JOIN outcome o USING (employee_id)
