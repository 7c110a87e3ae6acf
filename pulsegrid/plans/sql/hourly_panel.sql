-- All measures side by side: of the sources that have a value, the most preferred one supplies it.
-- needs: hourly_grid hourly_labs arterial_blood_gas hourly_vitals hourly_gcs hourly_urine_output
WITH of_admission AS (
    SELECT 1 AS preference, * EXCLUDE (pt) FROM hourly_labs
    UNION ALL BY NAME
    SELECT 2 AS preference, hadm_id, hr, so2 AS spo2, temperature AS tempc,
           bicarbonate, calcium, chloride, glucose, hematocrit, hemoglobin, lactate, potassium, sodium,
           COLUMNS('^(po2|pco2|pao2fio2ratio|ph|baseexcess|totalco2|.+hemoglobin)$') AS 'bg_\1'
    FROM arterial_blood_gas
), of_stay AS (
    SELECT 3 AS preference, * FROM hourly_vitals
    UNION ALL BY NAME FROM hourly_gcs
    UNION ALL BY NAME FROM hourly_urine_output
), offers AS (
    FROM hourly_grid LEFT JOIN of_stay USING (icustay_id, hr)
    UNION ALL BY NAME
    FROM hourly_grid JOIN of_admission USING (hadm_id, hr)
)
SELECT subject_id, hadm_id, icustay_id, hr,
       arg_min(COLUMNS(* EXCLUDE (subject_id, hadm_id, icustay_id, hr, preference)),
               ifnull(preference, 0))
FROM offers
GROUP BY subject_id, hadm_id, icustay_id, hr
