-- Usable urine rows of included stays, with rinse that went in as a negative volume.
-- needs: included_stays
SELECT row_id, icustay_id, ceil(epoch(charttime - intime) / 3600)::INTEGER AS hr,
       CASE WHEN NOT isnan(value) THEN if(itemid = 227488, -abs(value), value) END AS volume
FROM outputevents JOIN included_stays USING (icustay_id)
WHERE charttime IS NOT NULL AND coalesce(iserror, 0) <> 1
  AND itemid IN (40055, 40056, 40057, 40069, 40085, 40086, 40094, 40096, 40405, 40428, 40473, 40651,
                 40715, 43175, 226557, 226558, 226559, 226560, 226561, 226563, 226564, 226565,
                 226567, 226584, 227488, 227489)
