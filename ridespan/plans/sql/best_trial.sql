WITH {trials},
searches AS (SELECT run_id, count(*) AS n_trials, count(loss) AS n_usable FROM trials GROUP BY ALL)
SELECT run_id, trial, loss, n_trials, n_usable, winners.* EXCLUDE (run_id, trial, loss)
FROM winners JOIN searches USING (run_id)
