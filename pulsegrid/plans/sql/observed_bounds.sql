-- First and last monitored hour of each stay that has a heart rate near its clerical times.
SELECT icustay_id,
       date_trunc('hour', min(charttime) + INTERVAL 59 MINUTE) AS intime,
       date_trunc('hour', max(charttime) + INTERVAL 59 MINUTE) AS outtime,
       count(*) AS n_readings
FROM icustays AS clerical JOIN chartevents USING (icustay_id)
WHERE itemid IN (211, 220045)
  AND charttime + INTERVAL 12 HOUR > clerical.intime
  AND charttime - INTERVAL 12 HOUR < clerical.outtime
GROUP BY icustay_id
