-- ROC curves of highest pulse over lowest systolic pressure.
-- needs: stay_features
WITH steps AS (
    SELECT horizon, round(heartrate_max / sysbp_min, 9) AS threshold,
           count(*) FILTER (hospital_expire_flag = 1) AS up,
           count(*) FILTER (hospital_expire_flag = 0) AS across
    FROM stay_features
    WHERE hospital_expire_flag IN (0, 1) AND threshold IS NOT NULL
    GROUP BY ALL
    UNION ALL SELECT unnest([6, 12, 24]), NULL, 0, 0
), points AS (
    SELECT *, row_number() OVER so_far - 1 AS point_no,
           sum(up) OVER so_far::BIGINT AS tp, sum(across) OVER so_far::BIGINT AS fp,
           nullif(sum(up) OVER whole, 0) AS positives, nullif(sum(across) OVER whole, 0) AS negatives
    FROM steps
    WINDOW whole AS (PARTITION BY horizon), so_far AS (whole ORDER BY threshold DESC NULLS FIRST)
)
SELECT horizon, point_no, threshold, tp, fp, tp / positives AS tpr, fp / negatives AS fpr,
       sum(across * (tp - up / 2)) OVER (PARTITION BY horizon) / positives / negatives AS roc_auc
FROM points
