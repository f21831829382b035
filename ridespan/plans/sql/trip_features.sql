WITH {trips}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       duration_sec, duration, hour, dayofweek, is_weekend, pu_do
FROM trips
