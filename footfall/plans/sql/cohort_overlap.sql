WITH members AS (
    SELECT task_id, list_distinct(list(user_id)) AS users, list_distinct(list(session_id)) AS sessions
    FROM tasks LEFT JOIN cohort USING (task_id) GROUP BY task_id)
SELECT a.task_id AS task_a, b.task_id AS task_b, len(a.users) AS users_a, len(b.users) AS users_b,
       len(list_intersect(a.users, b.users)) AS shared_users,
       len(list_intersect(a.sessions, b.sessions)) AS shared_sessions,
       shared_users / nullif(len(list_distinct(a.users || b.users)), 0) AS jaccard
FROM members a JOIN members b ON a.task_id < b.task_id
