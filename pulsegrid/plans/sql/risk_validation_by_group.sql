-- Calibration and discrimination per patient group, from all pairs of a death and a survivor.
-- needs: lstm_batch_scoring icu_cohort
WITH members AS (
    SELECT hospital_expire_flag AS died, round(probability, 9) AS risk,
           unnest(['gender', 'ethnicity', 'admission_type', 'dbsource', 'all']) AS attribute,
           unnest([gender, ethnicity, admission_type, dbsource, 'all']) AS category
    FROM lstm_batch_scoring JOIN icu_cohort USING (icustay_id)
    WHERE hospital_expire_flag IN (0, 1)
), placed AS (
    SELECT *, (
        SELECT avg((1 + sign(own.risk - other.risk) * (own.died - other.died)) / 2)
        FROM members other
        WHERE other.attribute = own.attribute AND other.category IS NOT DISTINCT FROM own.category
          AND other.died <> own.died
    ) AS placement
    FROM members own
)
SELECT attribute, category, count(*) AS n_stays, sum(died)::BIGINT AS n_died,
       sum(risk) AS expected_deaths, avg((risk - died) ** 2) AS brier,
       avg(placement) FILTER (died = 1) AS roc_auc,
       sqrt(var_samp(placement) FILTER (died = 1) / n_died
            + var_samp(placement) FILTER (died = 0) / (n_stays - n_died)) AS auc_se
FROM placed
GROUP BY attribute, category
