-- Each hour's last blood-gas sample if it is arterial, with oxygenation indices.
-- needs: specimen_probability included_stays
WITH placed AS (
    SELECT hadm_id, charttime,
           ceil(epoch(charttime - ifnull(max(intime) FILTER (intime <= charttime), min(intime)))
                / 3600)::INTEGER AS hr
    FROM specimen_probability JOIN included_stays USING (hadm_id)
    GROUP BY hadm_id, charttime
), closing AS (
    SELECT hadm_id, hr, max(charttime) AS charttime FROM placed GROUP BY ALL
)
SELECT drawn.*, hr, specimen_pred, specimen_prob, spo2, fio2_chartevents,
       7.13 * ifnull(fio2, fio2_chartevents) - 1.25 * pco2 - drawn.po2 AS aado2_calc,
       drawn.po2 / (ifnull(fio2, fio2_chartevents) * 0.01) AS pao2fio2ratio
FROM closing
JOIN blood_gas_samples AS drawn USING (hadm_id, charttime)
JOIN gas_oxygen_match USING (hadm_id, charttime)
JOIN specimen_probability USING (hadm_id, charttime)
WHERE drawn.specimen = 'ART' OR specimen_prob > 0.75
