WITH {points},
marked AS (
    SELECT *,
           coalesce(loss < min(loss) OVER (
               PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS improves
    FROM points
),
tracked AS (
    SELECT *, max(step) FILTER (improves) OVER (PARTITION BY run_id ORDER BY step) AS best_step
    FROM marked
),
ends AS (
    SELECT run_id,
           bool_or(step - best_step >= 50) AS stopped,
           coalesce(min(step) FILTER (step - best_step >= 50), max(step)) AS stop_step,
           min(loss) AS full_best_rmse
    FROM tracked
    GROUP BY run_id
)
SELECT run_id, stopped, stop_step, max(best_step) AS best_iteration, min(loss) AS best_rmse,
       full_best_rmse
FROM ends JOIN tracked USING (run_id)
WHERE step <= stop_step
GROUP BY ALL
