-- One flag per reason to leave a monitored stay out of the study.
-- needs: observed_bounds
SELECT icustay_id,
       round(date_diff('day', dob, admittime) / 365.242::DOUBLE, 4) AS age,
       ((age <= 16 OR age > 89) IS TRUE)::INTEGER AS exclusion_adult,
       ((has_chartevents_data = 0) IS TRUE)::INTEGER AS exclusion_valid_data,
       (date_diff('hour', seen.intime, seen.outtime) <= 4)::INTEGER AS exclusion_short_stay_4hr,
       (date_diff('hour', seen.intime, seen.outtime) <= 1)::INTEGER AS exclusion_short_stay_1hr,
       ((deathtime IS NOT NULL AND regexp_matches(diagnosis, 'organ doner|doner account', 'i'))
           IS TRUE)::INTEGER AS exclusion_organ_donor,
       greatest(exclusion_adult, exclusion_valid_data, exclusion_short_stay_1hr,
                exclusion_organ_donor) AS excluded
FROM icustays
JOIN observed_bounds AS seen USING (icustay_id)
JOIN patients USING (subject_id)
JOIN admissions USING (hadm_id)
