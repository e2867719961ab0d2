SELECT page_id, count(*) AS views, count(*) FILTER (place = 1) AS landings, count(*) FILTER (place = steps) AS exits,
       count(*) FILTER (steps = 1) AS bounces, count(*) FILTER (place = 1 AND payments > 0) AS paying_landings,
       bounces / nullif(landings, 0) AS bounce_rate
FROM (SELECT session_id, page_id, count(*) OVER (PARTITION BY session_id) AS steps,
             row_number() OVER (PARTITION BY session_id ORDER BY acted_at, page_id) AS place
      FROM timed_steps WHERE page_id IS NOT NULL)
JOIN all_sessions USING (session_id) GROUP BY page_id
