WITH searches AS (
    SELECT fields['search_keyword'] AS keyword, TRY_CAST(fields['action_time'] AS TIMESTAMP) AS acted_at FROM messages
    WHERE accepted AND fields['action_time'] >= '0001'
      AND regexp_full_match(fields['action_time'], '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d'))
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword)::INT AS keyword_rank,
       keyword, count(*) AS searches
FROM (SELECT keyword, time_bucket(INTERVAL 15 MINUTE, acted_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM searches WHERE keyword <> '' AND acted_at IS NOT NULL)
GROUP BY window_start, keyword QUALIFY keyword_rank <= 10
