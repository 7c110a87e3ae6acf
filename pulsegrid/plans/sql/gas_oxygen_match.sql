-- Each blood-gas sample with the latest bedside readings shortly before it.
-- needs: blood_gas_samples charted_oxygen
WITH pairs AS (
    SELECT drawn.hadm_id, drawn.charttime, po2, spo2, fio2_chartevents,
           if(spo2 IS NOT NULL AND bed.charttime >= drawn.charttime - INTERVAL 2 HOUR,
              bed.charttime, NULL) AS spo2_at,
           if(fio2_chartevents IS NOT NULL, bed.charttime, NULL) AS fio2_at
    FROM blood_gas_samples AS drawn LEFT JOIN charted_oxygen AS bed
      ON bed.hadm_id = drawn.hadm_id
     AND bed.charttime BETWEEN drawn.charttime - INTERVAL 4 HOUR AND drawn.charttime
    WHERE drawn.hadm_id IS NOT NULL AND po2 IS NOT NULL
)
SELECT hadm_id, charttime, po2,
       arg_max(spo2, spo2_at) AS spo2, max(spo2_at) AS spo2_time,
       arg_max(fio2_chartevents, fio2_at) AS fio2_chartevents, max(fio2_at) AS fio2_time
FROM pairs
GROUP BY ALL
