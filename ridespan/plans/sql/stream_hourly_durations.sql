WITH {trips}
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       pulocationid,
       count(*) AS n_trips,
       avg(duration) AS mean_duration,
       max(duration) AS max_duration
FROM trips
WHERE source_month = '2024-01' AND duration > 0.0001 AND pulocationid IS NOT NULL
GROUP BY ALL
