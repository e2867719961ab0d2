SELECT task_id, date AS load_date, count(*) AS action_rows, count(DISTINCT session_id) AS sessions,
       count(nullif(search_keyword, '')) AS searches, count(click_category_id) AS clicks,
       count(order_category_ids) AS orders, count(pay_category_ids) AS payments
FROM cohort_rows GROUP BY 1, 2
