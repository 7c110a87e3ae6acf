-- Mean and quartiles of six vitals per hour of the first day and outcome.
-- needs: hourly_panel
SELECT vital, hr, hospital_expire_flag, count(x) AS n, avg(x) AS mean,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75
FROM (
    FROM hourly_panel
    UNPIVOT INCLUDE NULLS (x FOR vital IN (heartrate, sysbp, diabp, meanbp, resprate, spo2))
)
JOIN included_stays USING (icustay_id)
WHERE hr BETWEEN 0 AND 24 AND hospital_expire_flag IN (0, 1)
GROUP BY ALL
