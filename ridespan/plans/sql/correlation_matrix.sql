WITH {trips},
firsts AS (
    FROM (
        SELECT *, struct_pack({numbers}, duration) AS whole
        FROM trips
        WHERE source_month = '2024-01'
    )
    UNPIVOT INCLUDE NULLS (x FOR column_a IN ({numbers}, duration))
)
SELECT column_a, column_b, {pair_statistics}
FROM (SELECT column_a, x, whole.* FROM firsts)
UNPIVOT INCLUDE NULLS (y FOR column_b IN ({numbers}, duration))
WHERE column_a < column_b
GROUP BY column_a, column_b
