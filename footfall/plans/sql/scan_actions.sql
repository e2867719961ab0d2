SELECT * FROM raw_range_rows
