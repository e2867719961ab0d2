WITH owned AS (
    SELECT coalesce(log.user_id, all_sessions.user_id) AS user_id, session_id
    FROM user_visit_action log LEFT JOIN all_sessions USING (session_id))
SELECT last_changes.user_id, changed_at AS closed_at,
       last_changes.user_id IN (SELECT user_id FROM user_info) AS had_profile,
       count(owned.user_id) AS erased_rows, count(DISTINCT nullif(session_id, '')) AS touched_sessions
FROM last_changes LEFT JOIN owned USING (user_id)
WHERE change_type = 'delete' GROUP BY 1, 2
