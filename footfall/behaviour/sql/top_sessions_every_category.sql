SELECT click_category_id AS category_id,
       row_number() OVER (category ORDER BY count(*) DESC, session_id)::INT AS session_rank,
       session_id, count(*) AS click_count, count(*) OVER category AS category_sessions,
       count(*) / sum(count(*)) OVER category AS click_share
FROM user_visit_action WHERE session_id <> '' AND click_category_id IS NOT NULL
GROUP BY click_category_id, session_id
WINDOW category AS (PARTITION BY click_category_id) QUALIFY session_rank <= 10
