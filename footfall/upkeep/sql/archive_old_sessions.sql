WITH dated AS (
    SELECT date, nullif(session_id, '') AS session_id,
           coalesce(CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                         THEN TRY_CAST(date AS DATE) END, action_day) AS day
    FROM actions),
judged AS (
    SELECT *, coalesce(IF(session_id IS NULL, day, max(day) OVER (PARTITION BY session_id)) < DATE '2024-03-04', false)
              AS moves
    FROM dated)
SELECT coalesce(nullif(date, ''), 'unknown') AS load_date,
       count(*) FILTER (NOT moves) AS live_rows, count(*) FILTER (moves) AS archived_rows,
       count(DISTINCT session_id) FILTER (NOT moves) AS live_sessions,
       count(DISTINCT session_id) FILTER (moves) AS archived_sessions
FROM judged GROUP BY 1
