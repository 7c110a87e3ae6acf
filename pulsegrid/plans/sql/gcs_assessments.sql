-- The coma score of every assessment, with gaps filled from the one before.
-- needs: included_stays
WITH entries AS (
    SELECT icustay_id, charttime, itemid,
           CASE WHEN itemid || ' ' || value IN ('723 1.0 ET/Trach', '223900 No Response-ETT') THEN 0
                WHEN NOT isnan(valuenum) THEN valuenum
           END AS score
    FROM chartevents SEMI JOIN included_stays USING (icustay_id)
    WHERE itemid IN (184, 220739, 723, 223900, 454, 223901)
      AND charttime IS NOT NULL AND coalesce(error, 0) <> 1
), moments AS (
    SELECT icustay_id, charttime,
           max(score) FILTER (itemid IN (184, 220739)) AS eyes,
           max(score) FILTER (itemid IN (723, 223900)) AS verbal,
           max(score) FILTER (itemid IN (454, 223901)) AS motor
    FROM entries
    GROUP BY ALL
), pairs AS (
    SELECT later.*, if(epoch(later.charttime - earlier.charttime) < 6 * 3600, earlier, NULL) AS past
    FROM moments AS later ASOF LEFT JOIN moments AS earlier
      ON later.icustay_id = earlier.icustay_id AND later.charttime > earlier.charttime
)
SELECT icustay_id, charttime,
       ifnull(eyes, past.eyes) AS gcseyes,
       ifnull(verbal, past.verbal) AS gcsverbal,
       ifnull(motor, past.motor) AS gcsmotor,
       CASE WHEN gcsverbal = 0 THEN 15
            WHEN past.verbal = 0 THEN ifnull(eyes, 4) + verbal + ifnull(motor, 6)
            ELSE ifnull(gcseyes, 4) + ifnull(gcsverbal, 5) + ifnull(gcsmotor, 6)
       END AS gcs,
       list_count([gcseyes, gcsverbal, gcsmotor])::INTEGER AS components_measured,
       ((verbal = 0) IS TRUE)::INTEGER AS endotrachflag
FROM pairs
