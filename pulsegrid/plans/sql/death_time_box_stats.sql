-- The box plot of hours to death.
-- needs: death_time_labels
WITH boxed AS (
    SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3,
           x < q1 - 1.5 * (q3 - q1) AS low, x > q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT hosp_deathtime_hours::DOUBLE AS x FROM death_time_labels)
)
SELECT count(*) AS n, min(q1) AS p25, median(x) AS p50, min(q3) AS p75,
       least(p25, min(x) FILTER (NOT low)) AS whisker_low,
       greatest(p75, max(x) FILTER (NOT high)) AS whisker_high,
       count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high
FROM boxed
