logged AS (
    SELECT *,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 60 AS actual
    FROM prediction_log
),
scored AS (
    SELECT *, actual - predicted AS residual
    FROM logged
    WHERE actual IS NOT NULL AND isfinite(predicted)
)
