{kept},
encodings AS (
    SELECT feature,
           category,
           count(*) AS n_trips,
           avg(duration) AS mean_duration,
           any_value(overall) AS prior,
           (sum(duration) + 10 * any_value(overall)) / (count(*) + 10) AS encoding
    FROM (SELECT duration, (SELECT avg(duration) FROM kept) AS overall, {category} FROM kept)
    GROUP BY feature, category
)
