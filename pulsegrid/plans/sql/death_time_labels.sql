-- Stays that ended in death in hospital, with their time-to-death class.
-- needs: included_stays
SELECT icustay_id, subject_id, hosp_deathtime_hours,
       if(hosp_deathtime_hours < 24, 0, if(hosp_deathtime_hours < 168, 1, 2)) AS death_class
FROM included_stays
WHERE hospital_expire_flag = 1 AND hosp_deathtime_hours >= 0
