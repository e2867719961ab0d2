SELECT tasks.task_id, count(DISTINCT session_id) AS session_count, count(DISTINCT cohort.user_id) AS users,
       count(session_id) AS action_rows, count(click_category_id) AS clicks, count(order_category_ids) AS orders,
       count(pay_category_ids) AS payments
FROM tasks LEFT JOIN cohort USING (task_id) LEFT JOIN range_rows USING (task_id, session_id) GROUP BY 1
