WITH {stacked}
SELECT source_month,
       count(*) AS n_rows,
       count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') <> source_month) AS n_outside_month,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       fsum(total_amount) AS amount_sum,
       count(zone_toll_fee) AS n_zone_toll
FROM stacked
GROUP BY source_month
