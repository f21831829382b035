WITH {encodings},
listed AS (
    SELECT row_no, vendorid, hour, dayofweek, is_weekend, pu_do, {category}
    FROM (SELECT *, row_number() OVER () AS row_no FROM trips WHERE source_month = '2023-03')
),
encoded AS (
    SELECT listed.*, coalesce(encoding, (SELECT avg(duration) FROM kept)) AS value
    FROM listed LEFT JOIN encodings USING (feature, category)
)
SELECT vendorid, hour, dayofweek, is_weekend, pu_do,
       max(value) FILTER (feature = 'vendorid') AS vendorid_enc,
       max(value) FILTER (feature = 'hour') AS hour_enc,
       max(value) FILTER (feature = 'dayofweek') AS dayofweek_enc,
       max(value) FILTER (feature = 'is_weekend') AS is_weekend_enc,
       max(value) FILTER (feature = 'pu_do') AS pu_do_enc
FROM encoded
GROUP BY row_no, vendorid, hour, dayofweek, is_weekend, pu_do
