WITH user_days AS (
    SELECT DISTINCT user_id, action_day AS day, min(action_day) OVER (PARTITION BY user_id) AS first_day
    FROM user_steps)
SELECT action_day, count(*) FILTER (day = action_day) AS daily_users, count(DISTINCT user_id) AS weekly_users,
       count(*) FILTER (first_day = action_day) AS new_users, daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT action_day FROM user_steps) JOIN user_days ON day BETWEEN action_day - 6 AND action_day
GROUP BY 1
