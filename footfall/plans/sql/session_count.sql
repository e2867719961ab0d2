SELECT task_id, count(session_id) AS session_count FROM tasks LEFT JOIN cohort USING (task_id) GROUP BY task_id
