-- What becomes of the chart rows of every vital-sign code.
-- needs: vital_rows
WITH fates AS (
    SELECT itemid,
           CASE WHEN error = 1 THEN 'error'
                WHEN icustay_id IS NULL OR charttime IS NULL THEN 'unplaced'
                WHEN valuenum IS NULL OR isnan(valuenum) THEN 'missing'
                WHEN reading IS NULL THEN 'implausible'
                ELSE 'valid'
           END AS fate
    FROM vital_rows
)
SELECT itemid, vital, label, count(fate) AS n_rows,
       count(*) FILTER (fate = 'error') AS n_error,
       count(*) FILTER (fate = 'unplaced') AS n_unplaced,
       count(*) FILTER (fate = 'missing') AS n_missing,
       count(*) FILTER (fate = 'implausible') AS n_implausible,
       count(*) FILTER (fate = 'valid') AS n_valid
FROM vital_codes LEFT JOIN d_items USING (itemid) LEFT JOIN fates USING (itemid)
GROUP BY ALL
