-- Accuracy of the sine network per split.
-- needs: lstm_batch_scoring
SELECT split, count(*) AS n_stays, count(*) FILTER (prediction = hospital_expire_flag) AS n_correct,
       round(10000 * n_correct / n_stays) / 100 AS accuracy_pct
FROM lstm_batch_scoring JOIN vital_sequences USING (icustay_id)
WHERE hospital_expire_flag IN (0, 1)
GROUP BY split
