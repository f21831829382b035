WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(manifest AS JSON)) = 'OBJECT' THEN manifest END AS body
    FROM model_versions
),
entries AS (
    SELECT *,
           try_cast(body -> '$.feature_names' AS TEXT[]) AS features,
           try_cast(body -> '$.categorical_indices' AS INT[]) AS positions
    FROM parsed
)
SELECT model_name,
       model_version,
       model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest,
       experiment,
       body IS NOT NULL AS readable,
       body ->> '$.model_type' AS model_type,
       try_cast(body -> '$.parameters.depth' AS INT) AS depth,
       try_cast(body -> '$.parameters.learning_rate' AS DOUBLE) AS learning_rate,
       try_cast(body -> '$.parameters.iterations' AS INT) AS iterations,
       len(features)::INT AS n_features,
       CASE WHEN features IS NOT NULL
           THEN [features[i + 1] FOR i IN positions IF i BETWEEN 0 AND len(features) - 1]
       END AS categorical_features
FROM entries LEFT JOIN tracked_runs USING (run_id)
