SELECT category_id, sum(c)::BIGINT AS click_sessions, sum(c * o)::BIGINT AS order_sessions,
       sum(c * o * p)::BIGINT AS pay_sessions, sum((1 - c) * o)::BIGINT AS direct_order_sessions,
       order_sessions / nullif(click_sessions, 0) AS order_rate, pay_sessions / nullif(order_sessions, 0) AS pay_rate
FROM (SELECT category_id, session_id, max(clicked) AS c, max(ordered) AS o, max(paid) AS p
      FROM touches WHERE session_id <> '' GROUP BY 1, 2)
GROUP BY 1
