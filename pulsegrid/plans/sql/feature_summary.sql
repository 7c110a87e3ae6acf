-- Descriptive statistics of every numeric input per horizon.
-- needs: numeric_inputs
SELECT horizon, feature, count(x) AS n, count(*) - count(x) AS n_null, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS p25, median(x) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM numeric_inputs
GROUP BY ALL
