WITH robots AS (
    SELECT session_id, true AS is_robot FROM all_sessions
    WHERE step_length > 60 AND (visit_length < 2 * step_length OR visit_length > 86400)),
clean AS (
    SELECT category_id, count(*) FILTER (kind = 'click' AND is_robot IS NULL) AS click_count,
           count(*) FILTER (kind = 'order' AND is_robot IS NULL) AS order_count,
           count(*) FILTER (kind = 'pay' AND is_robot IS NULL) AS pay_count,
           count(*) FILTER (kind = 'click' AND is_robot) AS robot_clicks
    FROM touches LEFT JOIN robots USING (session_id) GROUP BY category_id)
SELECT category_id,
       row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS clean_rank,
       raw_rank, click_count, order_count, pay_count, robot_clicks
FROM clean JOIN (SELECT category_id, category_rank AS raw_rank FROM shop_ranking) USING (category_id)
