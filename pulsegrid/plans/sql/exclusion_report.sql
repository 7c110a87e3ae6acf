-- Stays and patients per stage of exclusion.
-- needs: icu_cohort
WITH stages AS (
    SELECT stay.subject_id,
           unnest(['all', 'not_in_cohort', 'adult', 'valid_data', 'short_stay_4hr', 'short_stay_1hr',
                   'organ_donor', 'excluded', 'included']) AS stage,
           unnest([1, (excluded IS NULL)::INTEGER, exclusion_adult, exclusion_valid_data,
                   exclusion_short_stay_4hr, exclusion_short_stay_1hr, exclusion_organ_donor,
                   excluded, 1 - excluded]) = 1 AS applies
    FROM icustays AS stay LEFT JOIN icu_cohort USING (icustay_id)
)
SELECT stage, count(*) FILTER (applies) AS n_stays,
       count(DISTINCT subject_id) FILTER (applies) AS n_patients, n_stays / count(*) AS share
FROM stages
GROUP BY stage
