-- Summaries of hours 0 to 6, 12 and 24 of every included stay.
-- needs: hourly_panel
WITH hours AS (
    SELECT COLUMNS('^(?:bg_)?(.*)$') AS '\1'
    FROM (SELECT unnest([6, 12, 24]) AS horizon, * FROM hourly_panel)
    WHERE hr BETWEEN 0 AND horizon
), summaries AS (
    SELECT horizon, icustay_id, sum(urineoutput) AS urineoutput,
           avg(COLUMNS(* EXCLUDE (horizon, icustay_id, urineoutput))) AS '\0_mean',
           max(COLUMNS(* EXCLUDE (horizon, icustay_id, urineoutput))) AS '\0_max',
           min(COLUMNS(* EXCLUDE (horizon, icustay_id, urineoutput))) AS '\0_min'
    FROM (SELECT * EXCLUDE (subject_id, hadm_id, hr) FROM hours)
    GROUP BY horizon, icustay_id
)
SELECT summaries.*, subject_id, hadm_id, dbsource, expire_flag, hospital_expire_flag, deathtime_hours,
       hosp_deathtime_hours, age, gender, ethnicity, admission_type, icustay_num
FROM summaries JOIN included_stays USING (icustay_id)
