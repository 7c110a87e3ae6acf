-- The model inputs by kind: how many are dropped, and how many vector positions the others fill.
-- needs: empty_feature_screen categorical_inputs
SELECT horizon, coalesce(kind, 'all') AS kind, count(*)::INTEGER AS n_inputs,
       count(*) FILTER (NOT kept)::INTEGER AS n_dropped,
       sum(if(kept, coalesce(n_categories, 1), 0))::BIGINT AS n_encoded
FROM empty_feature_screen LEFT JOIN (
    SELECT feature, count(DISTINCT [x]) AS n_categories
    FROM categorical_inputs WHERE split = 'train' GROUP BY feature
) USING (feature)
GROUP BY horizon, ROLLUP (empty_feature_screen.kind)
