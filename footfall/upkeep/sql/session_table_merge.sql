SELECT session_id, user_id, start_time, end_time, visit_length, step_length, clicked_categories, last_load_date
FROM all_sessions JOIN (
    SELECT session_id, count(DISTINCT click_category_id) AS clicked_categories, max(date) AS last_load_date
    FROM user_visit_action GROUP BY session_id) USING (session_id)
