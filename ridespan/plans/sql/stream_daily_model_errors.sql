WITH {scored}
SELECT model_name,
       model_version,
       tpep_pickup_datetime::DATE AS pickup_date,
       count(*) AS n_scored,
       avg(abs(residual)) AS mae,
       sqrt(avg(residual * residual)) AS rmse
FROM scored
GROUP BY ALL
