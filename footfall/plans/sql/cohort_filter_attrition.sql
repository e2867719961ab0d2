SELECT tasks.task_id,
       (SELECT count(*) FROM range_rows WHERE task_id = tasks.task_id) AS range_rows,
       (SELECT count(*) FROM range_sessions WHERE task_id = tasks.task_id) AS range_sessions,
       count(session_id) AS known_sessions,
       count(*) FILTER (pass_age) AS pass_age, count(*) FILTER (pass_professional) AS pass_professional,
       count(*) FILTER (pass_city) AS pass_city, count(*) FILTER (pass_sex) AS pass_sex,
       count(*) FILTER (pass_keywords) AS pass_keywords, count(*) FILTER (pass_categories) AS pass_categories,
       (SELECT count(*) FROM cohort WHERE task_id = tasks.task_id) AS cohort_sessions
FROM tasks LEFT JOIN known_sessions USING (task_id) GROUP BY tasks.task_id
