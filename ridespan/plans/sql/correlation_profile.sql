WITH {trips},
measured AS (
    SELECT column_name, {pair_statistics}
    FROM (SELECT *, passenger_count AS y FROM training)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN ({numbers}, duration, hour, dayofweek, is_weekend))
    WHERE column_name <> 'passenger_count'
    GROUP BY column_name
)
SELECT *,
       (row_number() OVER (
           ORDER BY round(abs(correlation), 9) DESC NULLS LAST, column_name
       ))::INT AS place
FROM measured
