WITH {trials}
SELECT run_id,
       trial,
       outcome.status AS status,
       'BoostedTrees' AS model,
       CAST(1 + list_count([depth, learning_rate, iterations, l2_leaf_reg, min_data_in_leaf,
                            random_strength, bagging_temperature, length(grow_policy)]) AS INT)
           AS n_params,
       loss AS val_rmse,
       min(loss) OVER (PARTITION BY run_id ORDER BY trial) AS best_so_far
FROM trials
JOIN search_trials USING (run_id, trial)
WHERE outcome.status IN ('ok', 'fail')
