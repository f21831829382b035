stacked AS (
    SELECT source_month,
           VendorID::BIGINT AS vendorid,
           tpep_pickup_datetime,
           tpep_dropoff_datetime,
           if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
           if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
           if(isnan(RatecodeID), NULL, RatecodeID) AS ratecodeid,
           store_and_fwd_flag,
           PULocationID::BIGINT AS pulocationid,
           DOLocationID::BIGINT AS dolocationid,
           payment_type,
           if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
           if(isnan(extra), NULL, extra) AS extra,
           if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
           if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
           if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
           if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
           if(isnan(total_amount), NULL, total_amount) AS total_amount,
           if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
           if(isnan(airport_fee), NULL, airport_fee) AS airport_fee,
           if(isnan(Zone_Toll_fee), NULL, Zone_Toll_fee) AS zone_toll_fee
    FROM (
        SELECT '2021-01' AS source_month, * FROM trips_2021_01
        UNION ALL BY NAME SELECT '2022-01' AS source_month, * FROM trips_2022_01
        UNION ALL BY NAME SELECT '2023-01' AS source_month, * FROM trips_2023_01
        UNION ALL BY NAME SELECT '2023-03' AS source_month, * FROM trips_2023_03
        UNION ALL BY NAME SELECT '2024-01' AS source_month, * FROM trips_2024_01
        UNION ALL BY NAME SELECT '2025-01' AS source_month, * FROM trips_2025_01
    )
)
