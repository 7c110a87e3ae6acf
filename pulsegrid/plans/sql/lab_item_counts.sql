-- Use of every laboratory code.
SELECT itemid, label, category, fluid, count(row_id) AS n_rows,
       count(*) FILTER (NOT isnan(valuenum)) AS n_numeric, count(DISTINCT hadm_id) AS n_admissions
FROM d_labitems LEFT JOIN labevents USING (itemid)
GROUP BY ALL
