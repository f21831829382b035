WITH {stacked}
SELECT * FROM stacked
