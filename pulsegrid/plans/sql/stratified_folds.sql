-- The stays of each label, shuffled by a hash and dealt into five folds.
-- needs: included_stays
SELECT icustay_id, hospital_expire_flag AS label,
       ((row_number() OVER (
           PARTITION BY hospital_expire_flag ORDER BY md5('fold-0:' || icustay_id)[:8], icustay_id
       ) - 1) % 5)::INTEGER AS fold
FROM included_stays
WHERE hospital_expire_flag IN (0, 1)
