current_metrics AS (
    SELECT run_id, metric_name, metric_value, step, logged_at
    FROM run_metrics
    WHERE NOT isnan(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY step DESC, logged_at DESC, metric_value DESC
    ) = 1
)
