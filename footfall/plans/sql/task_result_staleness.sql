WITH last_runs AS (
    SELECT * FROM task_run JOIN tasks USING (task_id) WHERE outcome = 'done'
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY started_at DESC, run_id DESC) = 1),
all_rows AS (
    SELECT date, session_id, NULL AS loaded_at FROM user_visit_action
    UNION ALL SELECT date, session_id, loaded_at FROM (SELECT DISTINCT * FROM action_backfill)),
marked AS (
    SELECT task_id, run_id, started_at, loaded_at, nullif(session_id, '') AS session,
           coalesce(loaded_at >= started_at, false) AS is_new,
           bool_and(is_new) OVER (PARTITION BY task_id, session_id) AS is_all_new
    FROM last_runs JOIN all_rows ON date >= first_date AND date <= coalesce(last_date, date))
SELECT task_id, run_id, started_at, min(loaded_at) FILTER (is_new) AS stale_since,
       count(*) FILTER (NOT is_new) AS seen_rows, count(*) FILTER (is_new) AS new_rows,
       count(DISTINCT session) FILTER (is_new AND NOT is_all_new) AS changed_sessions,
       count(DISTINCT session) FILTER (is_all_new) AS new_sessions
FROM marked GROUP BY 1, 2, 3 HAVING new_rows > 0
