SELECT * FROM sample_rows
