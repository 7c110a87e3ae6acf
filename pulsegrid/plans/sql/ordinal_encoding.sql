-- The number of each stay's categories, or -1 for one unseen in training.
-- needs: one_hot_encoding
SELECT icustay_id,
       ifnull(max(category_no) FILTER (feature = 'ethnicity'), -1) AS ethnicity_code,
       ifnull(max(category_no) FILTER (feature = 'gender'), -1) AS gender_code,
       ifnull(max(category_no) FILTER (feature = 'admission_type'), -1) AS admission_type_code
FROM included_stays LEFT JOIN (FROM one_hot_encoding WHERE indicator = 1) USING (icustay_id)
GROUP BY icustay_id
