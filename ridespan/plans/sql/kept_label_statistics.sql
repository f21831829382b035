WITH {kept}
SELECT count(*) AS n_rows,
       avg(duration) AS label_mean,
       stddev_samp(duration) AS label_std,
       min(duration) AS label_min,
       max(duration) AS label_max,
       quantile_cont(duration, 0.95) AS label_p95
FROM kept
