SELECT * FROM result_sizes
