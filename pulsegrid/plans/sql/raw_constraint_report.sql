-- Violations of the raw tables' keys and pointers.
WITH keys(table_name, column_name, id) AS (
    SELECT 'patients', 'subject_id', subject_id FROM patients
    UNION ALL SELECT 'admissions', 'hadm_id', hadm_id FROM admissions
    UNION ALL SELECT 'icustays', 'icustay_id', icustay_id FROM icustays
    UNION ALL SELECT 'chartevents', 'row_id', row_id FROM chartevents
    UNION ALL SELECT 'labevents', 'row_id', row_id FROM labevents
    UNION ALL SELECT 'outputevents', 'row_id', row_id FROM outputevents
    UNION ALL SELECT 'd_items', 'itemid', itemid FROM d_items
    UNION ALL SELECT 'd_labitems', 'itemid', itemid FROM d_labitems
), pointer_lists(table_name, names, ids) AS (
    SELECT 'admissions', ['subject_id'], [subject_id] FROM admissions
    UNION ALL SELECT 'icustays', ['subject_id', 'hadm_id'], [subject_id, hadm_id] FROM icustays
    UNION ALL SELECT 'labevents', ['subject_id', 'hadm_id', 'itemid'], [subject_id, hadm_id, itemid]
              FROM labevents
    UNION ALL SELECT 'chartevents', ['subject_id', 'hadm_id', 'icustay_id', 'itemid'],
                     [subject_id, hadm_id, icustay_id, itemid] FROM chartevents
    UNION ALL SELECT 'outputevents', ['subject_id', 'hadm_id', 'icustay_id', 'itemid'],
                     [subject_id, hadm_id, icustay_id, itemid] FROM outputevents
), pointers AS (
    SELECT *, EXISTS (
        FROM keys
        WHERE keys.column_name = p.column_name AND keys.id = p.id
          AND keys.table_name <> if(p.table_name = 'labevents', 'd_items', 'd_labitems')
    ) AS found
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(ids) AS id FROM pointer_lists) AS p
)
SELECT table_name, column_name, 'unique' AS check_name, count(*) AS n_rows,
       count(*) - count(DISTINCT id) AS n_violations
FROM keys GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'filled', count(*), count(*) - count(id) FROM pointers GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'known', count(*), count(id) FILTER (NOT found) FROM pointers GROUP BY ALL
