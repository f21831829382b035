vendorid, passenger_count, trip_distance, ratecodeid, pulocationid, dolocationid, payment_type,
{charges},
congestion_surcharge, airport_fee
