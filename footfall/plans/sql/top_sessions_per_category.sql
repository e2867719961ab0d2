SELECT * FROM best_sessions
