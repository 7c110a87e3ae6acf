-- The first 15 and last 5 rows of the panel in patient order.
-- needs: hourly_panel
SELECT row_number() OVER (ORDER BY subject_id, hadm_id, icustay_id, hr) AS row_no,
       subject_id, hadm_id, icustay_id, hr, heartrate
FROM hourly_panel
QUALIFY row_no <= 15 OR row_no > count(*) OVER () - 5
