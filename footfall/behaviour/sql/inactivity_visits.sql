SELECT user_id, visit_no, min(acted_at) AS start_time, max(acted_at) AS end_time,
       count(*) AS actions, count(DISTINCT nullif(session_id, '')) AS session_ids
FROM (SELECT *, (1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY acted_at))::INT AS visit_no
      FROM (SELECT *, date_diff('second', lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at), acted_at)
                      AS pause
            FROM user_steps))
GROUP BY 1, 2
