-- Every stay with its observed times and its number among the patient's stays.
-- needs: observed_bounds
SELECT icustay_id, subject_id, seen.intime, seen.outtime,
       row_number() OVER (
           PARTITION BY subject_id ORDER BY seen.intime NULLS LAST, icustay_id
       )::INTEGER AS icustay_num
FROM icustays LEFT JOIN observed_bounds AS seen USING (icustay_id)
