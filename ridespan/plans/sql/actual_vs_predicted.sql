WITH {scored},
listed AS (
    SELECT model_name, model_version, kind, value,
           if(min(value) OVER version = max(value) OVER version, 0.5, 0) AS margin,
           min(value) OVER version - margin AS low,
           max(value) OVER version + margin AS high
    FROM scored UNPIVOT (value FOR kind IN (actual, predicted))
    WINDOW version AS (PARTITION BY model_name, model_version)
),
placed AS (SELECT *, least(floor((value - low) / (high - low) * 50), 49)::INT AS bin FROM listed),
bins AS (
    SELECT *, unnest(range(50))::INT AS bin
    FROM (SELECT DISTINCT model_name, model_version, low, high FROM listed)
)
SELECT model_name,
       model_version,
       bin,
       bins.low + bin * (bins.high - bins.low) / 50 AS lower_edge,
       count(*) FILTER (kind = 'actual') AS n_actual,
       count(*) FILTER (kind = 'predicted') AS n_predicted
FROM bins LEFT JOIN placed USING (model_name, model_version, bin)
GROUP BY ALL
