overview (topic, item, statistic, stat_value) AS (
    SELECT 'missing', item, 'count', n::DOUBLE
    FROM (
        SELECT count(*) - count(COLUMNS(*))
        FROM (
            SELECT tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, {numbers}
            FROM profiled
        )
    ) UNPIVOT (n FOR item IN (COLUMNS(*)))
    UNION ALL
    SELECT 'anchor', item, unnest(['null_both', 'correlation']), unnest([null_both, correlation])
    FROM (SELECT item, {pair_statistics} FROM pairs WHERE item <> 'passenger_count' GROUP BY item)
    UNION ALL
    SELECT 'passengers',
           passenger_count::BIGINT::TEXT,
           unnest(['mean_total_amount', 'trip_count']),
           unnest([avg(total_amount), count(total_amount)])
    FROM profiled
    WHERE passenger_count IS NOT NULL
    GROUP BY passenger_count
)
