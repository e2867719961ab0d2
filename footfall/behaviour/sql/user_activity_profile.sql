SELECT user_info.user_id, count(DISTINCT nullif(session_id, '')) AS sessions, count(DISTINCT action_day) AS active_days,
       max(acted_at) AS last_seen, count(nullif(search_keyword, '')) AS searches, count(click_category_id) AS clicks,
       count(order_category_ids) AS orders, count(pay_category_ids) AS payments,
       first(click_category_id ORDER BY same_clicks DESC, click_category_id) AS favourite_category_id
FROM user_info LEFT JOIN (
    SELECT *, count(click_category_id) OVER (PARTITION BY user_id, click_category_id) AS same_clicks FROM actions)
USING (user_id) GROUP BY 1
