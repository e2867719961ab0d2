SELECT from_page, to_page, count(*) AS moves, count(*) / views AS conversion, avg(seconds) AS avg_seconds
FROM (SELECT page_id AS from_page, lead(page_id) OVER path AS to_page, count(*) OVER (PARTITION BY page_id) AS views,
             date_diff('second', acted_at, lead(acted_at) OVER path) AS seconds
      FROM timed_steps WHERE page_id IS NOT NULL
      WINDOW path AS (PARTITION BY session_id ORDER BY acted_at, page_id))
WHERE to_page IS NOT NULL GROUP BY from_page, to_page, views
