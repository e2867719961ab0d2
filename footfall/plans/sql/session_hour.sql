SELECT task_id, session_id, start_day, start_hour FROM cohort WHERE start_time IS NOT NULL
