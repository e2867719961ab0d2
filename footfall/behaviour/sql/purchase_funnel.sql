WITH searching AS (
    SELECT *, min(acted_at) FILTER (search_keyword <> '') OVER (PARTITION BY session_id) AS searched_at
    FROM timed_steps),
clicking AS (
    SELECT *, min(acted_at) FILTER (click_category_id NOTNULL AND acted_at >= searched_at)
              OVER (PARTITION BY session_id) AS clicked_at
    FROM searching),
ordering AS (
    SELECT *, min(acted_at) FILTER (order_category_ids NOTNULL AND acted_at >= clicked_at)
              OVER (PARTITION BY session_id) AS ordered_at
    FROM clicking)
SELECT start_day, count(*) AS sessions, count(searched_at) AS searched, count(clicked_at) AS clicked,
       count(ordered_at) AS ordered, count(paid_at) AS paid
FROM (SELECT session_id, searched_at, clicked_at, ordered_at, min(action_day) AS start_day,
             min(acted_at) FILTER (pay_category_ids NOTNULL AND acted_at >= ordered_at) AS paid_at
      FROM ordering GROUP BY ALL)
GROUP BY 1
