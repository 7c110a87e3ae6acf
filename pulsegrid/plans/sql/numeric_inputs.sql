-- The 120 numeric model inputs, one row per horizon, stay and input.
-- needs: stay_features
SELECT horizon, icustay_id, split, cells.hospital_expire_flag, feature, x
FROM (
    FROM stay_features UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS('^(age|icustay_num|urineoutput|.*_(mean|min|max))$'))
    )
) AS cells
JOIN included_stays USING (icustay_id)
