-- Counts, shares and ranks of the categorical attributes.
-- needs: patient_summary
WITH cells(attribute, category) AS (
    UNPIVOT (SELECT gender, ethnicity, admission_type FROM patient_summary) ON COLUMNS(*)
    INTO NAME attribute VALUE category
)
SELECT attribute, category, count(*) AS n,
       (n / sum(n) OVER (PARTITION BY attribute))::DOUBLE AS share,
       row_number() OVER (PARTITION BY attribute ORDER BY n DESC, category)::INTEGER AS place
FROM (FROM cells UNION ALL SELECT 'stay_admission_type', admission_type FROM included_stays)
WHERE category IS NOT NULL
GROUP BY attribute, category
QUALIFY attribute <> 'ethnicity' OR place <= 5
