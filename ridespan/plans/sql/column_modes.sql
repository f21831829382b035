WITH {stacked},
counted AS (
    SELECT column_name, value, count(value) AS n, max(n) OVER (PARTITION BY column_name) AS most
    FROM stacked UNPIVOT INCLUDE NULLS (value FOR column_name IN ({numbers}, zone_toll_fee))
    GROUP BY column_name, value
)
SELECT column_name,
       min(value) FILTER (n = most) AS mode_value,
       max(n) AS frequency,
       count(value) FILTER (n = most) AS n_tied,
       sum(n)::BIGINT AS n_present
FROM counted
GROUP BY column_name
