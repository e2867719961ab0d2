SELECT * FROM cohort_ratios
