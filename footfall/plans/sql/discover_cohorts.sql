WITH known AS (SELECT * FROM all_sessions JOIN user_info USING (user_id)),
habits AS (
    SELECT session_id, list_distinct(list(search_keyword)) AS searched,
           list_distinct(list(click_category_id::VARCHAR)) AS clicked
    FROM user_visit_action GROUP BY session_id),
choices AS (
    SELECT user_id, orders > 0 AS orders, [a, b, c, d, e, f] AS chosen
    FROM known JOIN habits USING (session_id),
         unnest(list_distinct(['', sex])) ta (a),
         unnest(list_distinct(['', IF(age BETWEEN 0 AND 119, (age // 10 * 10)::VARCHAR, NULL)])) tb (b),
         unnest(list_distinct(['', professional])) tc (c), unnest(list_distinct(['', city])) td (d),
         unnest(list_distinct([''] || searched)) te (e), unnest([''] || clicked) tf (f)
    WHERE len([value FOR value IN chosen IF value <> '']) BETWEEN 1 AND 3
      AND NOT contains(concat(a, b, c, d, e, f), ',')),
overall AS (SELECT count(*) AS total, count(*) FILTER (orders > 0) AS ordering FROM known)
SELECT chosen[1] AS sex, chosen[2] AS age_group, chosen[3] AS professional, chosen[4] AS city, chosen[5] AS keyword,
       chosen[6] AS category, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (orders) AS ordering_sessions, ordering_sessions / sessions / (ordering / total) AS lift
FROM choices, overall GROUP BY chosen, total, ordering
HAVING ordering > 0 AND sessions >= greatest(20, ceil(total / 1000))
   AND ordering_sessions * total >= 2 * sessions * ordering
