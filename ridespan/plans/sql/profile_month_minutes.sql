WITH {trips},
profiled AS (FROM trips WHERE source_month = '2021-01'),
pairs AS (
    FROM (SELECT *, passenger_count AS y FROM profiled)
    UNPIVOT INCLUDE NULLS (x FOR item IN ({numbers}, duration, hour, dayofweek, is_weekend))
),
{overview}
SELECT * FROM overview
UNION ALL
SELECT 'label',
       'duration',
       unnest([
           'count', 'mean', 'std', 'min', 'max', 'p25', 'p50', 'p75', 'p90', 'p95', 'p98', 'p99'
       ]),
       unnest(
           [count(duration), avg(duration), stddev_samp(duration), min(duration), max(duration)]
           || quantile_cont(duration, [0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99])
       )
FROM profiled
UNION ALL
SELECT 'trimmed',
       'duration',
       unnest(['mean', 'std', 'min', 'max', 'p95']),
       unnest([
           avg(duration), stddev_samp(duration), min(duration), max(duration),
           quantile_cont(duration, 0.95)
       ])
FROM profiled
WHERE duration > 0.0001 AND duration < (SELECT quantile_cont(duration, 0.99) FROM profiled)
