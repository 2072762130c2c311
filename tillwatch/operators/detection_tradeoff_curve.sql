-- needs: labelled_scores
-- Metrics at every distinct score used as the threshold.
WITH t AS (SELECT min(risk_score) AS threshold FROM labelled_scores GROUP BY round(risk_score, 9)),
c AS (
    SELECT t.threshold,
        count(*) FILTER (WHERE s.risk_score >= t.threshold AND s.ground_truth = 1) AS tp,
        count(*) FILTER (WHERE s.risk_score >= t.threshold AND s.ground_truth <> 1) AS fp,
        count(*) FILTER (WHERE s.risk_score < t.threshold AND s.ground_truth = 1) AS fn,
        count(*) FILTER (WHERE s.risk_score < t.threshold AND s.ground_truth <> 1) AS tn
    FROM t, labelled_scores s
    GROUP BY t.threshold
)
SELECT threshold,
    CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
    CAST(fn AS BIGINT) AS false_negatives, CAST(tn AS BIGINT) AS true_negatives,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate
FROM c
