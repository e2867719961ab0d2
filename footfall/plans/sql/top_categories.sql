SELECT task_id, category_rank, category_id, click_count, order_count, pay_count
FROM cohort_ranking WHERE category_rank <= 10
