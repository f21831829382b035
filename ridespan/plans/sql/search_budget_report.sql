WITH {trials},
stops AS (
    SELECT budget, min(loss) FILTER (trial < budget) - min(loss) AS excess
    FROM (SELECT *, unnest([5, 10, 15, 20, 25, 30]) AS budget FROM trials)
    GROUP BY run_id, budget
)
SELECT budget,
       count(excess) AS n_searches,
       count(*) FILTER (excess = 0) AS n_at_best,
       avg(excess) AS mean_excess_loss
FROM stops
GROUP BY budget
