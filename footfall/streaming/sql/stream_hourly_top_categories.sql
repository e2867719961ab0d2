SELECT hour_start, row_number() OVER (
           PARTITION BY hour_start ORDER BY sum(clicked) DESC, sum(ordered) DESC, sum(paid) DESC, category_id)::INT
           AS category_rank,
       category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
       sum(paid)::BIGINT AS pay_count
FROM (SELECT *, date_trunc('hour', acted_at) AS hour_start FROM touches WHERE acted_at IS NOT NULL)
GROUP BY hour_start, category_id QUALIFY category_rank <= 10
