SELECT task_id, session_id, user_id FROM cohort
