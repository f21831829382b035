WITH {current_metrics},
measured AS (
    SELECT run_id,
           max(metric_value) FILTER (metric_name = 'val_rmse') AS val_rmse,
           max(metric_value) FILTER (metric_name = 'val_mae') AS val_mae,
           max(metric_value) FILTER (metric_name = 'val_r2') AS val_r2
    FROM current_metrics
    GROUP BY run_id
),
chosen AS (
    SELECT run_id,
           max(param_value) FILTER (param_name = 'depth') AS depth,
           max(param_value) FILTER (param_name = 'learning_rate') AS learning_rate,
           max(param_value) FILTER (param_name = 'iterations') AS iterations
    FROM run_params
    GROUP BY run_id
)
SELECT parent_run_id,
       (row_number() OVER (PARTITION BY parent_run_id ORDER BY val_rmse, run_id))::INT AS place,
       run_id, val_rmse, val_mae, val_r2, depth, learning_rate, iterations
FROM tracked_runs JOIN measured USING (run_id) LEFT JOIN chosen USING (run_id)
WHERE parent_run_id IS NOT NULL AND run_status = 'FINISHED' AND val_rmse IS NOT NULL
QUALIFY place <= 3
