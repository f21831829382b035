WITH {stacked}
SELECT passenger_count, avg(total_amount) AS mean_total_amount, count(total_amount) AS trip_count
FROM stacked
WHERE passenger_count IS NOT NULL
GROUP BY passenger_count
