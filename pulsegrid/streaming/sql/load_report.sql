-- Lines per delivered file and outcome.
-- needs: checked_chart_lines
SELECT file_name, count(*) FILTER (outcome <> 'header') AS n_lines,
       count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome = 'blank') AS n_blank,
       count(*) FILTER (outcome = 'shape') AS n_shape,
       count(*) FILTER (outcome = 'no_id') AS n_no_id,
       count(*) FILTER (outcome = 'type') AS n_type
FROM checked_chart_lines
GROUP BY file_name
