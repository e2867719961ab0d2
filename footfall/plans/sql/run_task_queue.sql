SELECT task_id, IF(status = 'ok', 'done', 'rejected') AS outcome,
       session_count, sample_rows, category_rows, top_session_rows, detail_rows
FROM task_statuses LEFT JOIN result_sizes USING (task_id)
