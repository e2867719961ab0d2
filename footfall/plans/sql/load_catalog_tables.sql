SELECT coalesce(nullif(date, ''), 'unknown') AS load_date, count(*) AS action_rows,
       count(nullif(search_keyword, '')) AS searches, count(click_category_id) AS clicks,
       count(order_category_ids) AS orders, count(pay_category_ids) AS payments,
       count(*) FILTER (user_id IN (SELECT user_id FROM user_info)) AS known_user_rows
FROM user_visit_action GROUP BY 1
