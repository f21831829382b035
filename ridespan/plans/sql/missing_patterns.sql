WITH {trips},
flagged AS (
    SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL
    FROM (
        SELECT tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, {numbers}
        FROM training
    )
),
listed AS (
    SELECT coalesce(list(name ORDER BY name) FILTER (missing), []) AS missing_columns
    FROM flagged UNPIVOT (missing FOR name IN (COLUMNS(* EXCLUDE (row_no))))
    GROUP BY row_no
)
SELECT missing_columns, count(*) AS n_rows FROM listed GROUP BY missing_columns
