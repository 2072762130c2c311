-- needs: detection_tradeoff_curve
-- The lowest threshold with recall at least 0.75 and false-positive rate at most 0.10.
SELECT * FROM detection_tradeoff_curve
WHERE recall >= 0.75 AND false_positive_rate <= 0.10
ORDER BY threshold
LIMIT 1
