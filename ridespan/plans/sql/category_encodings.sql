WITH {encodings}
SELECT * FROM encodings
