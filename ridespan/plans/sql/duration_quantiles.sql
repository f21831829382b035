WITH {trips},
found AS (
    SELECT unnest([500, 900, 950, 980, 990, 999]) AS per_mille,
           unnest(quantile_cont(duration_sec, [0.5, 0.9, 0.95, 0.98, 0.99, 0.999])) AS duration_sec
    FROM training
)
SELECT *, duration_sec / 60 AS duration FROM found
