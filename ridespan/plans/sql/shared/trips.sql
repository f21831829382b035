{stacked},
trips AS (
    SELECT *,
           epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros,
           micros / 1e6 AS duration_sec,
           duration_sec / 60 AS duration,
           hour(tpep_pickup_datetime)::INT AS hour,
           (isodow(tpep_pickup_datetime) - 1)::INT AS dayofweek,
           coalesce(isodow(tpep_pickup_datetime) >= 6, false)::INT AS is_weekend,
           {route} AS pu_do
    FROM stacked
),
training AS (FROM trips WHERE source_month IN ('2021-01', '2022-01', '2023-01', '2024-01')),
unseen AS (FROM trips WHERE source_month IN ('2023-03', '2025-01'))
