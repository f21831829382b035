WITH {trips},
options AS (
    SELECT unnest([500, 900, 950, 980, 990, 999]) AS per_mille,
           unnest(quantile_cont(duration, [0.5, 0.9, 0.95, 0.98, 0.99, 0.999])) AS duration_limit
    FROM training
)
SELECT per_mille,
       duration_limit,
       count(*) AS n_kept,
       avg(duration) AS label_mean,
       stddev_samp(duration) AS label_std
FROM options JOIN training ON duration > 0.0001 AND duration < duration_limit
GROUP BY ALL
