SELECT session_id, date_trunc('minute', acted_at) AS minute_start, min(user_id) AS user_id,
       count(*) AS clicks, count(DISTINCT click_category_id) AS categories
FROM timed_steps WHERE click_category_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20
