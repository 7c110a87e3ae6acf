-- Hours 0 to 6 of six vitals, with the outcome.
-- needs: hourly_panel
SELECT icustay_id, hr, heartrate, sysbp, diabp, meanbp, resprate, spo2, hospital_expire_flag
FROM hourly_panel JOIN included_stays USING (icustay_id)
WHERE hr BETWEEN 0 AND 6
