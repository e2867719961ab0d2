SELECT task_id, category_id, count(*) AS order_count
FROM (SELECT task_id, unnest(order_categories) AS category_id FROM cohort_rows) GROUP BY 1, 2
