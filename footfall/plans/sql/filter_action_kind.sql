WITH of_cohort AS (SELECT * EXCLUDE (date) FROM raw_range_rows SEMI JOIN cohort USING (task_id, session_id))
SELECT *, 'click' AS kind FROM of_cohort WHERE click_category_id IS NOT NULL
UNION ALL SELECT *, 'order' FROM of_cohort WHERE order_category_ids IS NOT NULL
UNION ALL SELECT *, 'pay' FROM of_cohort WHERE pay_category_ids IS NOT NULL
