WITH {scored},
totals AS (SELECT model_name, model_version, count(*) AS n_rows FROM logged GROUP BY ALL)
SELECT model_name,
       model_version,
       n_rows,
       count(residual) AS n_scored,
       avg(residual * residual) AS mse,
       sqrt(mse) AS rmse,
       avg(abs(residual)) AS mae,
       CASE
           WHEN n_scored < 2 THEN NULL
           WHEN count(DISTINCT actual) = 1 THEN (mse = 0)::DOUBLE
           ELSE 1 - mse / var_pop(actual)
       END AS r2
FROM totals LEFT JOIN scored USING (model_name, model_version)
GROUP BY model_name, model_version, n_rows
