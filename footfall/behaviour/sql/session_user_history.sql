WITH history AS (
    SELECT own.session_id, own.user_id, start_time, date_diff('second', acted_at, start_time) AS ago,
           nullif(earlier.session_id, '') AS earlier_session, click_category_id, order_category_ids
    FROM all_sessions own LEFT JOIN user_steps earlier ON own.user_id = earlier.user_id AND acted_at < start_time
    WHERE own.user_id IS NOT NULL AND start_time IS NOT NULL)
SELECT session_id, user_id, start_time, min(ago) AS seconds_since_action,
       min(ago) FILTER (order_category_ids IS NOT NULL) AS seconds_since_order,
       count(click_category_id) FILTER (ago <= 604800) AS week_clicks,
       count(order_category_ids) FILTER (ago <= 604800) AS week_orders,
       count(DISTINCT earlier_session) FILTER (ago <= 604800) AS week_sessions,
       count(DISTINCT click_category_id) FILTER (ago <= 604800) AS week_categories
FROM history GROUP BY 1, 2, 3
