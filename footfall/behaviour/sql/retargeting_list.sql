WITH open_accounts AS (
    SELECT user_id FROM user_info UNION SELECT user_id FROM last_changes
    EXCEPT SELECT user_id FROM last_changes WHERE change_type = 'delete'),
purchases AS (SELECT user_id, acted_at, unnest(list_concat(order_products, pay_products)) AS product_id FROM user_steps)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY sessions DESC, last_look DESC, product_id)::INT
           AS product_rank, * EXCLUDE (user_id)
FROM (SELECT user_id, click_product_id AS product_id, count(DISTINCT session_id) AS sessions,
             min(acted_at) AS first_look, max(acted_at) AS last_look
      FROM timed_steps look SEMI JOIN open_accounts USING (user_id)
      WHERE click_product_id NOTNULL AND NOT EXISTS (
          FROM purchases WHERE user_id = look.user_id AND product_id = click_product_id AND acted_at >= look.acted_at)
      GROUP BY 1, 2 HAVING sessions >= 2)
