SELECT session_id, list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM user_visit_action WHERE session_id <> '' GROUP BY session_id
