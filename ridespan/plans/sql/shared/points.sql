points AS (
    SELECT run_id, step, metric_value AS loss
    FROM run_metrics
    WHERE metric_name = 'curve_rmse' AND isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC
    ) = 1
)
