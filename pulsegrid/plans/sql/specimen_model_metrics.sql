-- The fixed arterial-sample model against the recorded sources; the area comes from mean ranks.
-- needs: specimen_probability
WITH judged AS (
    SELECT specimen = 'ART' AS actual, specimen_prob > 0.75 AS said,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM specimen_probability
    WHERE specimen IS NOT NULL
    WINDOW by_score AS (ORDER BY specimen_prob)
)
SELECT count(*) AS n,
       count(*) FILTER (actual AND said) AS tp, count(*) FILTER (NOT actual AND said) AS fp,
       count(*) FILTER (actual AND NOT said) AS fn, count(*) FILTER (NOT actual AND NOT said) AS tn,
       (tp + tn) / greatest(n, 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (avg(mean_rank) FILTER (actual) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc
FROM judged
