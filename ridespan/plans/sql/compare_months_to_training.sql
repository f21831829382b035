WITH {trips},
expected AS (
    SELECT feature,
           avg((value IS NULL)::INT) AS train_missing_share,
           avg(value) AS train_mean,
           stddev_samp(value) AS train_std,
           min(value) AS low,
           max(value) AS high
    FROM training
    UNPIVOT INCLUDE NULLS (value FOR feature IN (passenger_count, trip_distance, {charges}))
    GROUP BY feature
),
observed AS (
    FROM unseen
    UNPIVOT INCLUDE NULLS (value FOR feature IN (passenger_count, trip_distance, {charges}))
)
SELECT source_month,
       feature,
       avg((value IS NULL)::INT) AS missing_share,
       avg(value) AS mean_value,
       train_missing_share,
       train_mean,
       train_std,
       count(*) FILTER (value NOT BETWEEN low AND high) AS n_outside
FROM observed LEFT JOIN expected USING (feature)
GROUP BY ALL
