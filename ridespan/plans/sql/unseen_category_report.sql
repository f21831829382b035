WITH {encodings}
SELECT source_month,
       feature,
       count(*) AS n_rows,
       count(DISTINCT category) AS n_categories,
       count(DISTINCT category) FILTER (n_trips IS NULL) AS n_unseen_categories,
       count(*) FILTER (n_trips IS NULL) AS n_unseen_rows
FROM (SELECT source_month, {category} FROM unseen) LEFT JOIN encodings USING (feature, category)
GROUP BY source_month, feature
