-- The ROC area of each numeric input alone, from mean ranks.
-- needs: numeric_inputs
WITH ranked AS (
    SELECT feature, x, hospital_expire_flag = 1 AS died,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM numeric_inputs
    WHERE horizon = 6 AND hospital_expire_flag IN (0, 1)
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(x, 9) NULLS LAST)
)
SELECT feature, count(x) FILTER (died) AS n_died, count(x) FILTER (NOT died) AS n_survived,
       (avg(mean_rank) FILTER (died AND x IS NOT NULL) - (n_died + 1) / 2)
           / nullif(n_survived, 0) AS roc_auc
FROM ranked
GROUP BY feature
