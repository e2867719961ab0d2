SELECT task_id, start_day, start_hour, hour_sessions AS sessions FROM quotas
