-- Seven hourly columns per stay and vital: the training median in gaps, 0 after the stay's end.
-- needs: sequence_input
WITH filled AS (
    SELECT icustay_id, vital, cells.hospital_expire_flag, 'h' || hr AS hour,
           coalesce(x, median(x) FILTER (split = 'train') OVER (PARTITION BY vital), 0) AS x
    FROM (
        FROM sequence_input
        UNPIVOT INCLUDE NULLS (x FOR vital IN (heartrate, sysbp, diabp, meanbp, resprate, spo2))
    ) AS cells
    JOIN included_stays USING (icustay_id)
)
SELECT icustay_id, vital, hospital_expire_flag, coalesce(COLUMNS('^h\d$'), 0)
FROM (PIVOT filled ON hour IN ('h0', 'h1', 'h2', 'h3', 'h4', 'h5', 'h6') USING max(x))
