-- The three categorical model inputs, one row per stay and input.
-- needs: included_stays
SELECT icustay_id, split, unnest(['ethnicity', 'gender', 'admission_type']) AS feature,
       unnest([ethnicity, gender, admission_type]) AS x
FROM included_stays
