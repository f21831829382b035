WITH {stacked}
SELECT row_number() OVER (
           ORDER BY tpep_pickup_datetime,
               tpep_dropoff_datetime NULLS FIRST, vendorid NULLS FIRST, passenger_count NULLS FIRST,
               trip_distance NULLS FIRST, ratecodeid NULLS FIRST, store_and_fwd_flag NULLS FIRST,
               pulocationid NULLS FIRST, dolocationid NULLS FIRST, payment_type NULLS FIRST,
               fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
               tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
               total_amount NULLS FIRST, congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST
       ) - 1 AS row_no,
       * EXCLUDE (source_month, zone_toll_fee)
FROM stacked
WHERE source_month = '2024-01' AND tpep_pickup_datetime IS NOT NULL
QUALIFY row_no < 5 OR row_no >= count(*) OVER () - 5
