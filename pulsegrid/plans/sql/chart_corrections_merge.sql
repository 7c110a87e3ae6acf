-- The newest version of every chart entry, and where it came from.
-- needs: chart_csv_ingest
SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN bool_or(line_id IS NULL) OVER (PARTITION BY row_id) THEN 'updated'
            ELSE 'inserted'
       END AS origin
FROM (FROM chartevents UNION ALL BY NAME FROM chart_csv_ingest)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY storetime DESC NULLS LAST, line_id DESC NULLS LAST
) = 1
