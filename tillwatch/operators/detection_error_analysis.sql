-- needs: labelled_scores
-- Employee-months wrong at threshold 85.
SELECT employee_id, year_month,
    CASE WHEN ground_truth = 1 THEN 'false_negative' ELSE 'false_positive' END AS error_type
FROM labelled_scores
WHERE (ground_truth = 1 AND risk_score < 85) OR (ground_truth <> 1 AND risk_score >= 85)
