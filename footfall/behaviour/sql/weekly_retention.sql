WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY first_week) AS first_week_users
    FROM (SELECT user_id, date_trunc('week', min(acted_at))::DATE AS first_week FROM user_steps GROUP BY 1))
SELECT first_week, ((action_day - first_week) // 7)::INT AS weeks_later, first_week_users,
       count(DISTINCT user_id) AS active_users, active_users / first_week_users AS retention
FROM user_steps JOIN firsts USING (user_id) GROUP BY 1, 2, 3
