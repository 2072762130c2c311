-- needs: labelled_scores
-- Confusion counts and rates of alerts at score 85.
WITH c AS (
    SELECT
        count(*) FILTER (WHERE risk_score >= 85 AND ground_truth = 1) AS tp,
        count(*) FILTER (WHERE risk_score >= 85 AND ground_truth <> 1) AS fp,
        count(*) FILTER (WHERE risk_score < 85 AND ground_truth = 1) AS fn,
        count(*) FILTER (WHERE risk_score < 85 AND ground_truth <> 1) AS tn
    FROM labelled_scores
)
SELECT 85.0::DOUBLE AS threshold,
    CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
    CAST(fn AS BIGINT) AS false_negatives, CAST(tn AS BIGINT) AS true_negatives,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate
FROM c
