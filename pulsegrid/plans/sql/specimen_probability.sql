-- The chance that a sample is arterial. The values are each input's weight, mean and offset.
-- needs: gas_oxygen_match
WITH model(input, weight, mean, shift) AS (VALUES
    ('spo2', -0.15356, 97.49420, 0.13429),
    ('fio2_chartevents', 0.00621, 51.49550, -0.24958),
    ('hemoglobin', 0.10559, 10.32307, 0.05954),
    ('so2', 0.13251, 93.66539, -0.23172),
    ('pco2', -0.01511, 42.08866, -0.01630),
    ('fio2', 0.01480, 63.97836, -0.31142),
    ('aado2', -0.00200, 442.21186, -0.01328),
    ('bicarbonate', -0.03220, 22.96894, -0.06535),
    ('totalco2', 0.05384, 24.72632, -0.01405),
    ('lactate', 0.08202, 3.06436, 0.06038),
    ('ph', 0.10956, 7.36233, -0.00617),
    ('o2flow', 0.00848, 7.59362, -0.35803)
), inputs AS (
    FROM (FROM gas_oxygen_match JOIN blood_gas_samples USING (hadm_id, charttime, po2))
    UNPIVOT INCLUDE NULLS (x FOR input IN (spo2, fio2_chartevents, hemoglobin, so2, pco2, fio2,
                                           aado2, bicarbonate, totalco2, lactate, ph, o2flow))
)
SELECT hadm_id, charttime, specimen,
       1 / (1 + exp(0.02544 - 0.04598 * po2
                    - sum(ifnull(weight * x, weight * mean + shift) ORDER BY input))) AS specimen_prob,
       ifnull(specimen, if(specimen_prob > 0.75, 'ART', NULL)) AS specimen_pred
FROM inputs JOIN model USING (input)
GROUP BY hadm_id, charttime, specimen, po2
