WITH {trips}
SELECT column_name,
       count(value) AS n_present,
       avg(value) AS mean_value,
       stddev_samp(value) AS std_value,
       min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM training UNPIVOT INCLUDE NULLS (value FOR column_name IN ({numbers}, duration))
GROUP BY column_name
