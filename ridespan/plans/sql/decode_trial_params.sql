WITH {trials}
SELECT * EXCLUDE (loss) FROM trials
