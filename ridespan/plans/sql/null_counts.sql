WITH {stacked},
present AS (
    SELECT source_month, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (source_month)))
    FROM stacked
    GROUP BY source_month
)
SELECT source_month, column_name, n_rows, n_rows - n AS n_missing
FROM present UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (source_month, n_rows))))
WHERE column_name <> 'zone_toll_fee' OR source_month = '2025-01'
