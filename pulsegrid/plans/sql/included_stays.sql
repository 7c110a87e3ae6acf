-- The study population, split by the calendar into training and test stays.
-- needs: icu_cohort
SELECT *, if(intime < TIMESTAMP '2205-01-01', 'train', 'test') AS split
FROM icu_cohort
WHERE excluded = 0
