-- How often each measure is present per hour.
-- needs: hourly_panel
SELECT hr, measure, count(*) AS n_stays, count(x) AS n_present, n_present / n_stays AS share
FROM hourly_panel UNPIVOT INCLUDE NULLS (
    x FOR measure IN (COLUMNS(* EXCLUDE (subject_id, hadm_id, icustay_id, hr)))
)
GROUP BY hr, measure
