SELECT grouping(s, a, c)::INT AS rolled_up,
       coalesce(s, '*') AS sex, coalesce(a, '*') AS age_group, coalesce(c, '*') AS city,
       count(*) AS sessions, count(DISTINCT user_id) AS users, count(*) FILTER (payments > 0) AS paying_sessions,
       avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length
FROM (SELECT all_sessions.*, coalesce(sex, '') AS s, coalesce(city, '') AS c,
             CASE WHEN age BETWEEN 0 AND 119 THEN (age // 10 * 10)::VARCHAR ELSE '' END AS a
      FROM all_sessions JOIN user_info USING (user_id))
GROUP BY CUBE (s, a, c) HAVING count(*) > 0
