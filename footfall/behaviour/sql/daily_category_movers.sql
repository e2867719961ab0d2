WITH daily AS (
    SELECT action_day, row_number() OVER (
               PARTITION BY action_day ORDER BY sum(clicked) DESC, sum(ordered) DESC, sum(paid) DESC, category_id)::INT
               AS category_rank,
           category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
           sum(paid)::BIGINT AS pay_count
    FROM touches WHERE acted_at IS NOT NULL GROUP BY action_day, category_id)
SELECT today.*, before.category_rank AS previous_rank,
       today.click_count - coalesce(before.click_count, 0) AS click_change
FROM daily today LEFT JOIN daily before
    ON before.category_id = today.category_id AND before.action_day = today.action_day - 1
WHERE today.category_rank <= 10
