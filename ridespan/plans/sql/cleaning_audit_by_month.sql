WITH {trips},
learned AS (
    SELECT source_month, quantile_cont(duration, 0.99) AS p99, {fill_value} AS fill_value
    FROM trips
    GROUP BY source_month
)
SELECT source_month,
       count(*) AS n_rows,
       count(*) FILTER (duration IS NULL) AS n_no_duration,
       count(*) FILTER (duration <= 0.0001) AS n_too_short,
       count(*) FILTER (duration > 0.0001 AND duration >= p99) AS n_too_long,
       count(*) FILTER (duration > 0.0001 AND duration < p99) AS n_kept,
       count(*) FILTER (passenger_count IS NULL) AS n_filled,
       fill_value,
       p99
FROM trips JOIN learned USING (source_month)
GROUP BY ALL
