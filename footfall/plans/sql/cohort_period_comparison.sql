WITH spans AS (
    SELECT task_id, first_date::DATE AS first_day,
           coalesce(last_date::DATE, (SELECT max(TRY_CAST(date AS DATE)) FROM user_visit_action
                                      WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d'))) - first_day + 1 AS days
    FROM tasks WHERE days > 0),
period_rows AS (
    SELECT task_id, back, actions.* FROM spans JOIN (VALUES (0), (1)) periods (back) ON true
    JOIN actions ON date BETWEEN (first_day - (back * days)::INT)::VARCHAR
                             AND (first_day + ((1 - back) * days - 1)::INT)::VARCHAR),
members AS (
    SELECT formed.* FROM (
        SELECT task_id, back, session_id, min(user_id) AS user_id, count(*) AS step_length,
               date_diff('second', min(acted_at), max(acted_at)) AS visit_length,
               list(search_keyword) AS searched, list(click_category_id) AS clicked
        FROM period_rows WHERE session_id <> '' GROUP BY ALL) formed
    JOIN user_info USING (user_id) JOIN tasks USING (task_id)
    WHERE (start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age)
      AND (professionals IS NULL OR list_contains(professionals, professional))
      AND (cities IS NULL OR list_contains(cities, city)) AND (wanted_sex IS NULL OR wanted_sex = sex)
      AND (keywords IS NULL OR list_has_any(keywords, searched))
      AND (category_ids IS NULL OR list_has_any(category_ids, clicked))),
member_rows AS (SELECT * FROM period_rows SEMI JOIN members USING (task_id, back, session_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY task_id, back
                                 ORDER BY clicks DESC, orders DESC, payments DESC, category_id)::INT AS place
    FROM (SELECT task_id, back, category_id, count(*) FILTER (kind = 1) AS clicks,
                 count(*) FILTER (kind = 2) AS orders, count(*) FILTER (kind = 3) AS payments
          FROM (SELECT task_id, back, 1 AS kind, click_category_id AS category_id FROM member_rows
                UNION ALL SELECT task_id, back, 2, unnest(order_categories) FROM member_rows
                UNION ALL SELECT task_id, back, 3, unnest(pay_categories) FROM member_rows)
          WHERE category_id NOTNULL GROUP BY ALL)),
sizes AS (
    SELECT task_id, count(*) FILTER (back = 0) AS current_sessions, count(*) FILTER (back = 1) AS previous_sessions
    FROM spans LEFT JOIN members USING (task_id) GROUP BY task_id),
items AS (
    SELECT spans.task_id, measure, band AS item, count(*) FILTER (back = 0) AS current_count,
           count(*) FILTER (back = 1) AS previous_count, NULL::INT AS current_rank, NULL::INT AS previous_rank
    FROM spans JOIN bands ON true
    LEFT JOIN members ON members.task_id = spans.task_id
                     AND IF(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT task_id, 'category', category_id::VARCHAR, max(clicks * (1 - back)), max(clicks * back),
           max(place) FILTER (back = 0), max(place) FILTER (back = 1)
    FROM ranked GROUP BY task_id, category_id HAVING min(place) <= 10)
SELECT task_id, measure, item, current_sessions, previous_sessions, current_count, previous_count,
       current_count - previous_count AS count_change,
       IF(measure = 'category', NULL, (current_count * 1000 // nullif(current_sessions, 0) + 5) // 10 / 100)
           AS current_ratio,
       IF(measure = 'category', NULL, (previous_count * 1000 // nullif(previous_sessions, 0) + 5) // 10 / 100)
           AS previous_ratio,
       current_rank, previous_rank
FROM items JOIN sizes USING (task_id)
