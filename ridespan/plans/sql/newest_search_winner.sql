WITH {trials}
SELECT run_id,
       trial,
       coalesce(depth, 8) AS depth,
       coalesce(learning_rate, 0.05) AS learning_rate,
       coalesce(iterations, 300) AS iterations,
       coalesce(min_data_in_leaf, 1) AS min_data_in_leaf
FROM winners JOIN tracked_runs USING (run_id)
WHERE experiment = 'minutes_model' AND run_name = 'boosted_search'
ORDER BY start_time DESC NULLS LAST, run_id
LIMIT 1
