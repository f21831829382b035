WITH {kept}
SELECT source_month, dayofweek, hour, is_weekend,
       count(*) AS n_trips,
       avg(duration) AS mean_duration,
       median(duration) AS median_duration
FROM kept
GROUP BY ALL
