WITH {kept}
SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       pulocationid, dolocationid, trip_distance, total_amount, duration,
       CASE
           WHEN duration IS NULL THEN 'no_duration'
           WHEN duration <= 0.0001 THEN 'too_short'
           ELSE 'too_long'
       END AS reason
FROM training
WHERE (duration > 0.0001 AND duration < (SELECT p99 FROM learned)) IS NOT TRUE
