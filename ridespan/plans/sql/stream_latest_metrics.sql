WITH {current_metrics}
SELECT * FROM current_metrics
