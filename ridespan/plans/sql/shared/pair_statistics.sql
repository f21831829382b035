count(*) FILTER (x IS NULL AND y IS NULL) AS null_both,
count(x + y) AS n_pairs,
CASE
    WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
        AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
    THEN corr(x, y)
END AS correlation
