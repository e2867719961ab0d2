SELECT * EXCLUDE (date) FROM sample_rows
