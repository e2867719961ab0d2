SELECT action_day, category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
       sum(paid)::BIGINT AS pay_count, count(*) FILTER (date > action_day::VARCHAR) AS late_touches
FROM touches WHERE acted_at IS NOT NULL GROUP BY 1, 2
