WITH {kept}
SELECT {features},
       duration,
       coalesce(duration > 0.0001 AND duration < (SELECT p99 FROM learned), false) AS in_range
FROM trips
WHERE source_month = '2025-01'
