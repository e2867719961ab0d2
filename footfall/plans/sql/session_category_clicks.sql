SELECT task_id, category_id, session_id, click_count FROM cohort_session_clicks
