WITH described AS (
    SELECT '2021-01' AS source_month, * FROM (DESCRIBE trips_2021_01)
    UNION ALL SELECT '2022-01', * FROM (DESCRIBE trips_2022_01)
    UNION ALL SELECT '2023-01', * FROM (DESCRIBE trips_2023_01)
    UNION ALL SELECT '2023-03', * FROM (DESCRIBE trips_2023_03)
    UNION ALL SELECT '2024-01', * FROM (DESCRIBE trips_2024_01)
    UNION ALL SELECT '2025-01', * FROM (DESCRIBE trips_2025_01)
),
layouts AS (
    SELECT replace(lower(column_name), ' ', '_') AS name,
           map(list(source_month), list(column_name)) AS spellings,
           map(list(source_month), list(column_type)) AS kinds,
           arg_max(
               column_type, coalesce(list_position(['BIGINT', 'DOUBLE'], column_type), 0)
           ) AS widest,
           count(*) < 6 OR count(DISTINCT (column_name, column_type)) > 1 AS drifts
    FROM described
    GROUP BY 1
),
listed AS (
    SELECT *,
           unnest((SELECT list(DISTINCT source_month) FROM described)) AS source_month,
           map(['INTEGER', 'BIGINT', 'DOUBLE', 'VARCHAR', 'TIMESTAMP'],
               ['int', 'bigint', 'double', 'string', 'timestamp_ntz']) AS spark_type
    FROM layouts
)
SELECT source_month,
       name AS column_name,
       spellings[source_month] AS raw_name,
       spark_type[kinds[source_month]] AS data_type,
       spark_type[widest] AS common_type,
       drifts,
       name IN (
           'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'vendorid', 'pulocationid',
           'dolocationid', 'passenger_count', 'ratecodeid', 'store_and_fwd_flag', 'payment_type',
           'congestion_surcharge', 'airport_fee'
       ) AS is_required
FROM listed
