WITH searches AS (
    SELECT * FROM (SELECT *, trim(regexp_replace(lower(search_keyword), '[ \t\r\n]+', ' ', 'g'), ' ') AS keyword
                   FROM actions)
    WHERE keyword <> ''),
credited AS (
    SELECT keyword, click_category_id, count(*) AS clicks
    FROM timed_steps click ASOF JOIN (
        SELECT session_id, acted_at, min(keyword) AS keyword FROM searches WHERE acted_at NOTNULL GROUP BY 1, 2) asked
        ON click.session_id = asked.session_id AND click.acted_at >= asked.acted_at
    WHERE click_category_id IS NOT NULL GROUP BY 1, 2)
SELECT keyword, searches, sessions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       first(click_category_id ORDER BY credited.clicks DESC, click_category_id) AS top_category_id
FROM (SELECT keyword, count(*) AS searches, count(DISTINCT nullif(session_id, '')) AS sessions FROM searches GROUP BY 1)
LEFT JOIN credited USING (keyword) GROUP BY 1, 2, 3
