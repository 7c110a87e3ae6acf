-- The first hours of stays drawn 60/20/20 by a hash of the seed and their id.
-- needs: hourly_grid
SELECT icustay_id, hr, hospital_expire_flag AS label,
       if(draw < 0.6, 'train', if(draw < 0.8, 'validation', 'test')) AS split
FROM (SELECT *, ('0x' || md5('0:' || icustay_id)[:8])::BIGINT / 2 ** 32 AS draw FROM included_stays)
JOIN hourly_grid USING (icustay_id)
WHERE hr BETWEEN 0 AND 6 AND hospital_expire_flag IN (0, 1)
