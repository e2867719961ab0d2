SELECT task_id, status, first_date::DATE AS start_date, last_date::DATE AS end_date, start_age, end_age,
       professionals, cities, wanted_sex AS sex, keywords, category_ids
FROM task_statuses LEFT JOIN tasks USING (task_id)
