SELECT task_id, category_id FROM cohort_ranking
