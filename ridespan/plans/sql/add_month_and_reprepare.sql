WITH {trips},
stages AS (
    SELECT 1 AS stage, * FROM training WHERE source_month < '2024-01'
    UNION ALL
    SELECT 2, * FROM training
),
learned AS (
    SELECT stage, quantile_cont(duration, 0.99) AS p99, {fill_value} AS fill_value
    FROM stages
    GROUP BY stage
)
SELECT stage, source_month, count(*) AS n_kept, avg(duration) AS mean_duration, p99, fill_value
FROM stages JOIN learned USING (stage)
WHERE duration > 0.0001 AND duration < p99
GROUP BY ALL
