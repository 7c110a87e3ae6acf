-- Hourly urine totals over distinct entries.
-- needs: urine_entries
SELECT icustay_id, hr, sum(volume) AS urineoutput, count(*) AS n_entries
FROM (SELECT DISTINCT * FROM urine_entries)
GROUP BY ALL
