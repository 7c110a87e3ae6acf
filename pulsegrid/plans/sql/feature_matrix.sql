-- One vector per stay: the indicators, then the filled numeric inputs by name.
-- needs: one_hot_encoding median_imputation empty_feature_screen
WITH cells AS (
    SELECT icustay_id, feature, indicator AS x, category_no,
           list_position(['ethnicity', 'gender', 'admission_type'], feature) AS part
    FROM one_hot_encoding
    WHERE feature IN (SELECT feature FROM empty_feature_screen WHERE kept)
    UNION ALL
    SELECT icustay_id, feature, feature_value, 0, 4 FROM median_imputation
)
SELECT icustay_id, split, hospital_expire_flag AS label,
       ifnull(list(x ORDER BY part, feature, category_no) FILTER (x IS NOT NULL), []) AS features
FROM included_stays LEFT JOIN cells USING (icustay_id)
GROUP BY ALL
