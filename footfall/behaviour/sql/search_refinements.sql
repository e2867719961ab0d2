WITH neighbours AS (
    SELECT session_id, search_keyword AS from_keyword, lead(search_keyword) OVER asked AS to_keyword,
           acted_at AS from_time, lead(acted_at) OVER asked AS to_time
    FROM timed_steps WHERE search_keyword <> ''
    WINDOW asked AS (PARTITION BY session_id ORDER BY acted_at, search_keyword))
SELECT from_keyword, to_keyword, count(*) AS refinements, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_keyword) AS share
FROM neighbours
WHERE from_keyword <> to_keyword AND NOT EXISTS (
    FROM timed_steps WHERE session_id = neighbours.session_id AND click_category_id IS NOT NULL
                       AND acted_at BETWEEN from_time AND to_time)
GROUP BY 1, 2
