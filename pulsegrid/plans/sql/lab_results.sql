-- Usable laboratory results, once per included stay. The values are each analyte's code and cap.
-- needs: included_stays
SELECT icustay_id, hadm_id, ceil(epoch(charttime - intime) / 3600)::INTEGER AS hr, analyte,
       if(valuenum <= cap, valuenum, NULL) AS result
FROM labevents
JOIN included_stays USING (hadm_id)
JOIN (VALUES
    ('aniongap', 50868, 10000), ('albumin', 50862, 10), ('bands', 51144, 100),
    ('bicarbonate', 50882, 10000), ('bilirubin', 50885, 150), ('creatinine', 50912, 150),
    ('chloride', 50902, 10000), ('glucose', 50931, 10000), ('hematocrit', 51221, 100),
    ('hemoglobin', 51222, 50), ('lactate', 50813, 50), ('platelet', 51265, 10000),
    ('potassium', 50971, 30), ('ptt', 51275, 150), ('inr', 51237, 50), ('pt', 51274, 150),
    ('sodium', 50983, 200), ('bun', 51006, 300), ('wbc', 51300, 1000), ('wbc', 51301, 1000)
) AS analytes(analyte, itemid, cap) USING (itemid)
WHERE charttime IS NOT NULL AND valuenum > 0 AND NOT isnan(valuenum)
