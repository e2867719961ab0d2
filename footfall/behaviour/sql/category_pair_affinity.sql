WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS holders, count(DISTINCT session_id) OVER () AS everyone
    FROM (SELECT DISTINCT session_id, click_category_id AS category_id FROM user_visit_action
          WHERE session_id <> '' AND click_category_id IS NOT NULL))
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS both_sessions,
       a.holders AS sessions_a, b.holders AS sessions_b, count(*) * a.everyone / (a.holders * b.holders) AS lift,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM members a JOIN members b ON a.session_id = b.session_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.holders, b.holders, a.everyone HAVING count(*) >= 5
