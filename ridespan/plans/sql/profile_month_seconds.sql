WITH {trips},
profiled AS (FROM trips WHERE source_month = '2024-01'),
pairs AS (
    FROM (SELECT *, passenger_count AS y FROM profiled)
    UNPIVOT INCLUDE NULLS (x FOR item IN ({numbers}, duration_sec))
),
{overview}
SELECT * FROM overview
UNION ALL
SELECT 'label',
       'duration_sec',
       unnest(['p50', 'p90', 'p99', 'p999']),
       unnest(quantile_cont(duration_sec, [0.5, 0.9, 0.99, 0.999]))
FROM profiled
