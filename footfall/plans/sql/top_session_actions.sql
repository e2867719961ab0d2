SELECT * FROM best_session_rows
