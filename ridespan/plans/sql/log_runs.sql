WITH {current_metrics},
entries AS (
    SELECT DISTINCT run_id, 'param' AS kind, param_name AS name, param_value AS text_value
    FROM run_params
    UNION ALL BY NAME
    SELECT run_id, 'metric' AS kind, metric_name AS name, metric_value AS number_value, step
    FROM current_metrics
)
SELECT run_id, kind, name, experiment, parent_run_id, text_value, number_value, step
FROM entries JOIN tracked_runs USING (run_id)
