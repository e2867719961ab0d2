SELECT * FROM all_sessions
