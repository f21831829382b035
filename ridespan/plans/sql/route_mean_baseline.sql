WITH {encodings},
scored AS (
    SELECT source_month,
           duration,
           duration - coalesce(encoding, (SELECT avg(duration) FROM kept)) AS miss
    FROM unseen LEFT JOIN encodings ON feature = 'pu_do' AND category = pu_do
    QUALIFY duration > 0.0001
        AND duration < quantile_cont(duration, 0.99) OVER (PARTITION BY source_month)
)
SELECT source_month,
       count(*) AS n_scored,
       avg(miss * miss) AS mse,
       sqrt(mse) AS rmse,
       avg(abs(miss)) AS mae,
       1 - mse / nullif(var_pop(duration), 0) AS r2
FROM scored
GROUP BY source_month
