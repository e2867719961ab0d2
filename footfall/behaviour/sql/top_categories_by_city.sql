SELECT city, row_number() OVER (
           PARTITION BY city ORDER BY sum(clicked) DESC, sum(ordered) DESC, sum(paid) DESC, category_id)::INT
           AS category_rank,
       category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
       sum(paid)::BIGINT AS pay_count
FROM touches JOIN all_sessions USING (session_id) JOIN user_info ON user_info.user_id = all_sessions.user_id
WHERE city <> '' GROUP BY city, category_id QUALIFY category_rank <= 10
