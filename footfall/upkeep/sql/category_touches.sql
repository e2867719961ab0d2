SELECT session_id, user_id, acted_at AS action_time, kind, category_id FROM touches
