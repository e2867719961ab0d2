SELECT * FROM raw_range_rows SEMI JOIN cohort USING (task_id, session_id)
