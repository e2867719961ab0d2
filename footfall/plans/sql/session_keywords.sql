SELECT session_id, list_sort(list_distinct(list(nullif(search_keyword, '')))) AS search_keywords
FROM user_visit_action WHERE session_id <> '' GROUP BY session_id
