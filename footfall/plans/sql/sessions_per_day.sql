SELECT DISTINCT task_id, start_day, day_sessions AS sessions, days FROM quotas
