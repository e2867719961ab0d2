SELECT * FROM cohort_ranking
