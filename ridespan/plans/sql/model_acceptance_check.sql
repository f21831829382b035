WITH {scored},
judged AS (
    SELECT model_name,
           model_version,
           count(residual) AS n_scored,
           avg(actual) AS label_mean,
           stddev_samp(actual) AS label_std,
           avg(abs(residual)) AS mae,
           sqrt(avg(residual * residual)) AS rmse,
           coalesce(mae < label_mean / 2 AND rmse < label_std, false) AS accepted
    FROM model_versions LEFT JOIN scored USING (model_name, model_version)
    GROUP BY model_name, model_version
)
SELECT *,
       accepted AND row_number() OVER (
           PARTITION BY model_name, accepted ORDER BY rmse, model_version DESC
       ) = 1 AS is_best
FROM judged
