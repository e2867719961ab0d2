WITH open_seconds AS (
    SELECT session_id, start_time, unnest(generate_series(start_time, end_time, INTERVAL 1 SECOND)) AS tick
    FROM all_sessions),
peaks AS (
    SELECT date_trunc('hour', tick) AS hour_start, count(*) AS peak_sessions, tick AS peak_time
    FROM open_seconds GROUP BY tick
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_sessions DESC, tick) = 1)
SELECT * FROM (
    SELECT date_trunc('hour', tick) AS hour_start, count(*) FILTER (tick = start_time) AS started_sessions,
           count(DISTINCT session_id) AS open_sessions
    FROM open_seconds GROUP BY 1) JOIN peaks USING (hour_start)
