-- Vital-sign rows that are placed and not struck out.
-- needs: vital_rows
SELECT row_id, icustay_id, charttime, vital, reading
FROM vital_rows
WHERE icustay_id IS NOT NULL AND charttime IS NOT NULL AND coalesce(error, 0) <> 1
