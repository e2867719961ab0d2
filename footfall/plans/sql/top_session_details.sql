SELECT * EXCLUDE (date) FROM best_session_rows
