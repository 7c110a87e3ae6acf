-- Monitored stays with demographics, outcomes and exclusion flags.
-- needs: monitoring_bounds cohort_exclusions
SELECT flags.*, stay.subject_id, hadm_id, dbsource, seen.intime, seen.outtime, icustay_num,
       gender, ethnicity, admission_type, hospital_expire_flag, expire_flag,
       ((epoch(dod - admittime) <= 30 * 86400) IS TRUE)::INTEGER AS thirtyday_expire_flag,
       los AS icu_los,
       epoch(dischtime - admittime) / 86400 AS hosp_los,
       ceil(epoch(deathtime - seen.intime) / 3600)::BIGINT AS hosp_deathtime_hours,
       ceil(epoch(dod - seen.intime) / 3600)::BIGINT AS deathtime_hours,
       deathtime AS deathtime_check
FROM cohort_exclusions AS flags
JOIN icustays AS stay USING (icustay_id)
JOIN patients USING (subject_id)
JOIN monitoring_bounds AS seen USING (icustay_id)
JOIN admissions USING (hadm_id)
