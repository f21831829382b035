SELECT experiment, run_name, run_id, start_time, run_status, count(*) OVER same_name AS n_runs
FROM tracked_runs
WHERE run_name IS NOT NULL
WINDOW same_name AS (PARTITION BY experiment, run_name)
QUALIFY row_number() OVER (same_name ORDER BY start_time DESC NULLS LAST, run_id) = 1
