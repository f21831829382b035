WITH {kept}
SELECT {features}, duration
FROM trips
WHERE source_month = '2023-03' AND duration > 0.0001 AND duration < (SELECT p99 FROM learned)
