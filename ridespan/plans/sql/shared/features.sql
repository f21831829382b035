vendorid,
coalesce(passenger_count, (SELECT fill_value FROM learned)) AS passenger_count,
trip_distance,
{charges},
hour, dayofweek, is_weekend, pu_do
