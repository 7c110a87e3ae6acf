-- Every delivered line with its eleven fields and its outcome.
WITH cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM chart_csv_lines
), unquoted AS (
    SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS field
    FROM cut
)
SELECT line_id, file_name, field,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN ifnull(line_text, '') = '' THEN 'blank'
            WHEN len(raw) <> 11 OR array_to_string(raw, ',') <> line_text THEN 'shape'
            WHEN field[1] IS NULL THEN 'no_id'
            WHEN list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') OR try_cast(x AS BIGINT) IS NULL
                               FOR x IN field[1:5] IF x IS NOT NULL])
              OR list_bool_or([NOT regexp_full_match(x, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                               OR try_cast(x AS TIMESTAMP)::VARCHAR IS DISTINCT FROM x
                               FOR x IN field[6:7] IF x IS NOT NULL])
              OR NOT regexp_full_match(field[9], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              OR (field[9] IS NOT NULL AND isfinite(try_cast(field[9] AS DOUBLE)) IS NOT TRUE)
              OR NOT regexp_full_match(field[11], '-?[0-9]+')
              OR (field[11] IS NOT NULL AND try_cast(field[11] AS INTEGER) IS NULL) THEN 'type'
            ELSE 'accepted'
       END AS outcome
FROM unquoted
