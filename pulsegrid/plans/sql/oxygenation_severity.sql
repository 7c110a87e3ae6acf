-- Each admission's worst oxygenation and its grade.
-- needs: arterial_blood_gas
SELECT hadm_id, count(*) AS n_hours, min(ratio) AS worst_ratio,
       first(hr ORDER BY ratio, hr) AS worst_hr,
       CASE WHEN worst_ratio > 300 THEN 'none' WHEN worst_ratio > 200 THEN 'mild'
            WHEN worst_ratio > 100 THEN 'moderate' ELSE 'severe' END AS severity,
       hospital_expire_flag
FROM (SELECT hadm_id, hr, round(pao2fio2ratio, 6) AS ratio FROM arterial_blood_gas)
JOIN admissions USING (hadm_id)
WHERE ratio IS NOT NULL
GROUP BY hadm_id, hospital_expire_flag
