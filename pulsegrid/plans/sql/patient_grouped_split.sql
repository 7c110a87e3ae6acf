-- Stays drawn 80/20 by a hash of the seed and their patient's id.
-- needs: included_stays
SELECT icustay_id, subject_id, hospital_expire_flag AS label,
       if(('0x' || md5('200:' || subject_id)[:8])::BIGINT / 2 ** 32 < 0.8, 'train', 'test') AS split
FROM included_stays
WHERE hospital_expire_flag IN (0, 1)
