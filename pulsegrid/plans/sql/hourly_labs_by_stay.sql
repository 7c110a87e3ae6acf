-- Mean of each analyte per included stay and hour.
-- needs: lab_results
PIVOT lab_results
ON analyte IN ('aniongap', 'albumin', 'bands', 'bicarbonate', 'bilirubin', 'creatinine', 'chloride',
               'glucose', 'hematocrit', 'hemoglobin', 'lactate', 'platelet', 'potassium', 'ptt',
               'inr', 'pt', 'sodium', 'bun', 'wbc')
USING avg(result)
GROUP BY icustay_id, hadm_id, hr
