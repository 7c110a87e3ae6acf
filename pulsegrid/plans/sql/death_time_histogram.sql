-- Stays per whole day to death.
-- needs: death_time_labels
SELECT (hosp_deathtime_hours // 24)::INTEGER AS death_day, count(*) AS n_stays
FROM death_time_labels
GROUP BY ALL
