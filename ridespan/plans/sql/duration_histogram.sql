WITH {kept},
placed AS (
    SELECT micros,
           if(min(micros) OVER () = max(micros) OVER (), 30000000, 0) AS margin,
           min(micros) OVER () - margin AS low,
           max(micros) OVER () + margin AS high
    FROM kept
),
bins AS (SELECT unnest(range(50)) AS bin, * FROM (SELECT DISTINCT low, high FROM placed)),
filled AS (
    SELECT least((micros - low) * 50 // (high - low), 49) AS bin, count(*) AS n
    FROM placed
    GROUP BY 1
)
SELECT bin::INT AS bin,
       (low + bin * (high - low) / 50) / 6e7 AS lower_edge,
       (low + (bin + 1) * (high - low) / 50) / 6e7 AS upper_edge,
       coalesce(n, 0) AS n_trips
FROM bins LEFT JOIN filled USING (bin)
