WITH stops AS (
    SELECT session_id, click_category_id AS item, count(DISTINCT session_id) OVER () AS total,
           row_number() OVER (PARTITION BY session_id ORDER BY min(acted_at), click_category_id) AS place
    FROM timed_steps WHERE click_category_id IS NOT NULL GROUP BY 1, 2),
pairs AS (
    SELECT session_id, a.item || '>' || b.item AS category_path, 2 AS path_length, b.place, a.total
    FROM stops a JOIN stops b USING (session_id) WHERE a.place < b.place
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= greatest(3, a.total / 1000)),
triples AS (
    SELECT session_id, category_path || '>' || item, 3, stops.place, pairs.total
    FROM pairs JOIN stops USING (session_id) WHERE pairs.place < stops.place)
SELECT category_path, path_length, count(*) AS sessions, count(*) / total AS support
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY category_path, path_length, total HAVING count(*) >= greatest(3, total / 1000)
