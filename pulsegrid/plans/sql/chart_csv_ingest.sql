-- The accepted lines as typed chart rows.
-- needs: checked_chart_lines
SELECT line_id, field[1]::BIGINT AS row_id, field[2]::BIGINT AS subject_id,
       field[3]::BIGINT AS hadm_id, field[4]::BIGINT AS icustay_id, field[5]::BIGINT AS itemid,
       field[6]::TIMESTAMP AS charttime, field[7]::TIMESTAMP AS storetime, field[8] AS value,
       field[9]::DOUBLE AS valuenum, field[10] AS valueuom, field[11]::INTEGER AS error
FROM checked_chart_lines
WHERE outcome = 'accepted'
