WITH {trials},
offered AS (
    FROM (SELECT run_id, COLUMNS(* EXCLUDE (run_id, trial, loss))::TEXT FROM winners)
    UNPIVOT (text FOR param_name IN (COLUMNS(* EXCLUDE (run_id))))
)
SELECT DISTINCT run_id, param_name, 'stored' AS origin, param_value AS stored_value
FROM run_params
UNION ALL BY NAME
SELECT run_id, param_name, 'added' AS origin, try_cast(text AS DOUBLE) AS added_number
FROM offered SEMI JOIN tracked_runs USING (run_id) ANTI JOIN run_params USING (run_id, param_name)
