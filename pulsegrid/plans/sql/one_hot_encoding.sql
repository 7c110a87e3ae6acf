-- Indicators of the categories seen in training.
-- needs: categorical_inputs
SELECT icustay_id, feature, category_no, category,
       (x IS NOT DISTINCT FROM category)::INTEGER AS indicator
FROM categorical_inputs JOIN (
    SELECT feature, x AS category,
           (row_number() OVER (PARTITION BY feature ORDER BY x NULLS LAST) - 1)::INTEGER AS category_no
    FROM categorical_inputs
    WHERE split = 'train'
    GROUP BY feature, x
) USING (feature)
