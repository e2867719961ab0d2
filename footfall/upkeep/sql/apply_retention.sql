WITH dated AS (
    SELECT user_id, nullif(session_id, '') AS session_id,
           coalesce(CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                         THEN TRY_CAST(date AS DATE) END, action_day) AS day
    FROM actions),
owned AS (
    SELECT IF(session_id IS NULL, user_id, coalesce(user_id, min(user_id) OVER (PARTITION BY session_id))) AS user_id,
           coalesce(IF(session_id IS NULL, day, max(day) OVER (PARTITION BY session_id)) < DATE '2024-03-04', false)
           AS is_archived
    FROM dated)
SELECT last_changes.user_id, changed_at AS closed_at,
       count(*) FILTER (NOT is_archived) AS live_rows, count(*) FILTER (is_archived) AS archived_rows
FROM last_changes LEFT JOIN owned USING (user_id)
WHERE change_type = 'delete' GROUP BY 1, 2
