WITH {trips}
SELECT column_name,
       count(*) - count(value) AS n_missing,
       count(value) AS n_present,
       avg(value) AS mean_value,
       stddev_samp(value) AS std_value,
       min(value) AS min_value,
       max(value) AS max_value
FROM trips UNPIVOT INCLUDE NULLS (value FOR column_name IN ({numbers}, duration))
WHERE source_month = '2024-01'
GROUP BY column_name
