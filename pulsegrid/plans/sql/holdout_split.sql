-- Stays drawn 80/20 by a hash of the seed and their id.
-- needs: included_stays
SELECT icustay_id, hospital_expire_flag AS label,
       if(('0x' || md5('200:' || icustay_id)[:8])::BIGINT / 2 ** 32 < 0.8, 'train', 'test') AS split
FROM included_stays
WHERE hospital_expire_flag IN (0, 1)
