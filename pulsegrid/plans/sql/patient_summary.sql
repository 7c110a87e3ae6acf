-- The study population by patient.
-- needs: included_stays
SELECT subject_id, count(*) AS n_stays, max(age) AS age, max(icustay_num) AS icustay_num,
       max(gender) AS gender, max(ethnicity) AS ethnicity,
       first(admission_type ORDER BY votes DESC, admission_type) AS admission_type
FROM (
    SELECT *, count(admission_type) OVER (PARTITION BY subject_id, admission_type) AS votes
    FROM included_stays
)
GROUP BY subject_id
