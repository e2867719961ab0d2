WITH candidates AS (
    SELECT session_id, date_trunc('hour', start_time) AS start_hour, count(*) OVER () AS population
    FROM all_sessions WHERE start_time IS NOT NULL),
shares AS (
    SELECT start_hour, count(*) AS stratum_sessions, least(1000, population) AS wanted,
           count(*) * wanted // population AS whole, count(*) * wanted % population AS remainder
    FROM candidates GROUP BY start_hour, population),
places AS (
    SELECT *, whole + (row_number() OVER (ORDER BY remainder DESC, start_hour) <= wanted - sum(whole) OVER ())::INT
              AS quota
    FROM shares)
SELECT start_hour, row_number() OVER (PARTITION BY start_hour ORDER BY session_id)::INT AS draw_no,
       session_id, stratum_sessions, stratum_sessions / quota AS weight
FROM (SELECT * FROM candidates JOIN places USING (start_hour)
      QUALIFY row_number() OVER (PARTITION BY start_hour ORDER BY md5('42:' || session_id)) <= quota)
