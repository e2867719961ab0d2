SELECT session_id, user_id, start_time, end_time, visit_length, step_length, search_keywords, click_category_ids
FROM all_sessions JOIN (
    SELECT session_id, list_sort(list_distinct(list(nullif(search_keyword, '')))) AS search_keywords,
           list_sort(list_distinct(list(click_category_id))) AS click_category_ids
    FROM user_visit_action GROUP BY session_id) USING (session_id)
