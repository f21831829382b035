WITH {trials}
SELECT run_id, trial, loss, depth, learning_rate FROM trials
