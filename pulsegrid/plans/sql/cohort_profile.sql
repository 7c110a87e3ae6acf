-- The study's key figures.
-- needs: patient_summary death_time_labels
WITH measured(topic, x) AS (
    SELECT unnest(['age', 'icustay_num', 'death_hours', 'death_days']), NULL::DOUBLE
    UNION ALL SELECT 'age', age FROM patient_summary
    UNION ALL SELECT 'icustay_num', icustay_num FROM patient_summary
    UNION ALL SELECT 'death_hours', hosp_deathtime_hours FROM death_time_labels
    UNION ALL SELECT 'death_days', hosp_deathtime_hours / 24 FROM death_time_labels
), lists(topic, statistics, figures) AS (
    SELECT topic, ['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max'],
           [count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), median(x),
            quantile_cont(x, 0.75), max(x)]
    FROM measured GROUP BY topic
    UNION ALL
    SELECT 'population', ['all_stays', 'all_patients', 'study_stays', 'study_patients', 'deaths'],
           [(SELECT count(*) FROM icustays), (SELECT count(*) FROM patients), count(*),
            count(DISTINCT subject_id), count(*) FILTER (hospital_expire_flag = 1)]
    FROM included_stays
    UNION ALL
    SELECT 'mortality', ['died', 'survived'],
           [round(avg(1000 * (hospital_expire_flag = 1)::INTEGER)) / 1000,
            round(avg(1000 * (hospital_expire_flag = 0)::INTEGER)) / 1000]
    FROM included_stays
    UNION ALL
    SELECT 'death_class', ['class_0', 'class_1', 'class_2'],
           [count(*) FILTER (death_class = 0), count(*) FILTER (death_class = 1),
            count(*) FILTER (death_class = 2)]
    FROM death_time_labels
)
SELECT topic, unnest(statistics) AS statistic, unnest(figures) AS figure FROM lists
