-- Mean saturation and highest oxygen setting per admission and moment.
SELECT hadm_id, charttime,
       avg(x) FILTER (itemid IN (646, 220277) AND x > 0 AND x <= 100) AS spo2,
       greatest(
           100 * max(x) FILTER (x <= 1 AND (itemid = 190 AND x > 0.20 OR itemid = 223835 AND x >= 0.21)),
           max(x) FILTER (x < 100 AND (itemid IN (3420, 3422) AND x > 0 OR itemid = 223835 AND x >= 21))
       ) AS fio2_chartevents
FROM (SELECT *, valuenum AS x FROM chartevents)
WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL AND coalesce(error, 0) <> 1
GROUP BY hadm_id, charttime
HAVING spo2 IS NOT NULL OR fio2_chartevents IS NOT NULL
