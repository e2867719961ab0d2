SELECT task_id, session_id, user_id FROM known_sessions WHERE pass_age
