WITH {trials},
scaled AS (
    SELECT loss - min(loss) OVER (PARTITION BY run_id) AS excess,
           (depth - 3.5) / 3 AS depth,
           try(ln(learning_rate / 0.03)) / ln(0.2 / 0.03) AS learning_rate,
           (iterations - 300.0) / 300 AS iterations,
           try(ln(l2_leaf_reg)) / ln(20) AS l2_leaf_reg,
           (min_data_in_leaf - 100.0) / 1900 AS min_data_in_leaf,
           (random_strength - 0.5) / 1.5 AS random_strength,
           bagging_temperature,
           (list_position(['SymmetricTree', 'Depthwise'], grow_policy) - 0.5) / 2 AS grow_policy
    FROM trials
    WHERE loss IS NOT NULL
)
SELECT parameter,
       least(floor(unit * 3), 2)::INT AS band,
       count(*) AS n_trials,
       avg(excess) AS mean_excess_loss
FROM scaled UNPIVOT (unit FOR parameter IN (COLUMNS(* EXCLUDE (excess))))
WHERE unit BETWEEN 0 AND 1
GROUP BY ALL
