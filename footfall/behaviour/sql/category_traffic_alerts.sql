WITH clicks AS (SELECT * FROM timed_steps WHERE click_category_id IS NOT NULL),
days AS (SELECT action_day, count(DISTINCT session_id) AS day_sessions FROM clicks GROUP BY 1),
counts AS (
    SELECT action_day, click_category_id AS category_id, count(DISTINCT session_id) AS found FROM clicks GROUP BY 1, 2),
grid AS (
    SELECT *, coalesce(found, 0) AS sessions
    FROM days JOIN (SELECT DISTINCT category_id FROM counts) ON true LEFT JOIN counts USING (action_day, category_id)),
looked_back AS (
    SELECT *, list({share: sessions / day_sessions, part: sessions::HUGEINT, whole: day_sessions::HUGEINT}) OVER (
                  PARTITION BY category_id ORDER BY action_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS shares
    FROM grid),
judged AS (
    SELECT *, sessions * usual.whole - day_sessions * usual.part AS excess
    FROM (SELECT *, list_sort(shares)[4] AS usual FROM looked_back WHERE len(shares) = 7))
SELECT action_day, category_id, sessions, day_sessions, day_sessions * usual.part / usual.whole AS expected,
       CASE WHEN excess * excess <= 9 * usual.whole * (day_sessions * usual.part + usual.whole) THEN 'usual'
            WHEN excess > 0 THEN 'surge' ELSE 'drop' END AS verdict
FROM judged WHERE sessions > 0 OR usual.part > 0
