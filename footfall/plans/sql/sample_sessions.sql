SELECT task_id, start_day, start_hour, draw_no, stratum_sessions, session_id, start_time FROM drawn
