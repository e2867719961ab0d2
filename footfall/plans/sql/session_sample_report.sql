SELECT task_id, start_day, start_hour, draw_no, stratum_sessions, session_id,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time, search_keywords, click_category_ids
FROM drawn
