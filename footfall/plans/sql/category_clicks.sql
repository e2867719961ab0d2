SELECT task_id, click_category_id AS category_id, count(*) AS click_count
FROM cohort_rows WHERE click_category_id IS NOT NULL GROUP BY 1, 2
