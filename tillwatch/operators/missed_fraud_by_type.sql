-- needs: labelled_scores
-- Missed fraud employee-months at threshold 85 per fraud type.
SELECT fraud_type, CAST(count(*) AS BIGINT) AS missed_count
FROM labelled_scores
WHERE ground_truth = 1 AND risk_score < 85 AND fraud_type IS NOT NULL
GROUP BY fraud_type
