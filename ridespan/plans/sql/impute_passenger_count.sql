WITH {stacked},
two_months AS (FROM stacked WHERE source_month IN ('2021-01', '2024-01'))
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       coalesce(passenger_count, (SELECT {fill_value} FROM two_months)) AS passenger_count,
       two_months.passenger_count IS NULL AS was_missing
FROM two_months
