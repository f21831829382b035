WITH {trips},
one_month AS (FROM trips WHERE source_month = '2024-01')
SELECT vendorid,
       coalesce(passenger_count, (SELECT {fill_value} FROM one_month)) AS passenger_count,
       trip_distance,
       pulocationid,
       dolocationid,
       {charges},
       duration_sec
FROM one_month
