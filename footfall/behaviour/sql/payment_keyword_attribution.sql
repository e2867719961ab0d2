SELECT IF(pay.acted_at <= asked.acted_at + INTERVAL 1 DAY, asked.text, '') AS keyword, count(*) AS payments,
       count(DISTINCT pay.user_id) AS users, coalesce(sum(len(pay_products)), 0)::BIGINT AS paid_articles
FROM user_steps pay ASOF LEFT JOIN (
    SELECT user_id, acted_at, min(search_keyword) AS text
    FROM user_steps WHERE search_keyword <> '' GROUP BY 1, 2) asked
    ON pay.user_id = asked.user_id AND pay.acted_at >= asked.acted_at
WHERE pay_category_ids IS NOT NULL GROUP BY 1
