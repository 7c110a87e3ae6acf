-- Numeric inputs with gaps filled by the training median.
-- needs: numeric_inputs
SELECT icustay_id, feature, ifnull(x, fill) AS feature_value, x IS NULL AS imputed
FROM numeric_inputs JOIN (
    SELECT horizon, feature, median(x) AS fill
    FROM numeric_inputs
    WHERE horizon = 6 AND split = 'train' AND x IS NOT NULL
    GROUP BY ALL
) USING (horizon, feature)
