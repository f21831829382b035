WITH {kept}
SELECT pu_do,
       count(*) AS n_trips,
       avg(duration) AS mean_duration,
       stddev_samp(duration) AS std_duration,
       min(duration) AS min_duration,
       quantile_cont(duration, 0.5) AS p50,
       quantile_cont(duration, 0.95) AS p95,
       max(duration) AS max_duration
FROM kept
GROUP BY pu_do
