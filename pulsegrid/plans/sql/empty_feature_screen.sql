-- How many training stays have each model input.
-- needs: numeric_inputs categorical_inputs
SELECT horizon, feature, kind, count(*) FILTER (present AND split = 'train') AS n_present,
       n_present > 0 AS kept
FROM (
    SELECT horizon, feature, 'numeric' AS kind, split, x IS NOT NULL AS present FROM numeric_inputs
    UNION ALL
    SELECT unnest([6, 12, 24]), feature, 'categorical', split, x IS NOT NULL FROM categorical_inputs
)
GROUP BY horizon, feature, kind
