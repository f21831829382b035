{trips},
learned AS (
    SELECT quantile_cont(duration, 0.99) AS p99, {fill_value} AS fill_value FROM training
),
kept AS (FROM training WHERE duration > 0.0001 AND duration < (SELECT p99 FROM learned))
