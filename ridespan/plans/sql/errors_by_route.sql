WITH {scored}
SELECT model_name,
       model_version,
       {route} AS pu_do,
       count(*) AS n_scored,
       avg(actual) AS mean_actual,
       avg(predicted) AS mean_predicted,
       avg(abs(residual)) AS mae,
       sqrt(avg(residual * residual)) AS rmse
FROM scored
GROUP BY ALL
