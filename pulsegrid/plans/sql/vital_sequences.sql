-- One matrix of hours by vitals per stay.
-- needs: vital_hour_pivot
SELECT icustay_id, split, hospital_expire_flag, [h0, h1, h2, h3, h4, h5, h6] AS vitals
FROM (
    SELECT icustay_id, list(COLUMNS('^h\d$') ORDER BY list_position(
        ['heartrate', 'sysbp', 'diabp', 'meanbp', 'resprate', 'spo2'], vital))
    FROM vital_hour_pivot
    GROUP BY icustay_id
)
JOIN included_stays USING (icustay_id)
