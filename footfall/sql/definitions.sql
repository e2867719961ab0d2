-- Definitions that the check statements share, in DuckDB's dialect. Each may use those above it.

-- The log with parsed times (acted_at) and id lists beside the raw columns.
actions AS (
    SELECT * EXCLUDE (lists), acted_at::DATE AS action_day,
           lists[1] AS order_categories, lists[2] AS order_products,
           lists[3] AS pay_categories, lists[4] AS pay_products
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND action_time >= '0001' THEN TRY_CAST(action_time AS TIMESTAMP) END AS acted_at,
               [[TRY_CAST(piece AS BIGINT) FOR piece IN string_split(ids, ',')
                 IF regexp_full_match(piece, '[+-]?\d+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL]
                FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]] AS lists
        FROM user_visit_action)
),

-- Rows that have both a session and a valid time.
timed_steps AS (
    SELECT * FROM actions WHERE session_id <> '' AND acted_at IS NOT NULL
),

-- Rows that have both a user and a valid time.
user_steps AS (
    SELECT * FROM actions WHERE user_id IS NOT NULL AND acted_at IS NOT NULL
),

all_sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(acted_at) AS start_time, max(acted_at) AS end_time,
           date_diff('second', min(acted_at), max(acted_at)) AS visit_length, count(*) AS step_length,
           count(nullif(search_keyword, '')) AS searches, count(click_category_id) AS clicks,
           count(order_category_ids) AS orders, count(pay_category_ids) AS payments
    FROM actions WHERE session_id <> '' GROUP BY session_id
),

touches AS (
    SELECT *, (kind = 'click')::INT AS clicked, (kind = 'order')::INT AS ordered, (kind = 'pay')::INT AS paid
    FROM (
        SELECT *, 'click' AS kind, click_category_id AS category_id FROM actions WHERE click_category_id IS NOT NULL
        UNION ALL SELECT *, 'order', unnest(order_categories) FROM actions
        UNION ALL SELECT *, 'pay', unnest(pay_categories) FROM actions)
),

shop_ranking AS (
    SELECT *, row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT
              AS category_rank
    FROM (SELECT category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
                 sum(paid)::BIGINT AS pay_count
          FROM touches GROUP BY category_id)
),

bands AS (
    SELECT measure, band, low, coalesce(high, 9223372036854775807) AS high
    FROM (VALUES
        ('visit_length', '1s_3s', 1, 3), ('visit_length', '4s_6s', 4, 6), ('visit_length', '7s_9s', 7, 9),
        ('visit_length', '10s_30s', 10, 30), ('visit_length', '30s_60s', 31, 60), ('visit_length', '1m_3m', 61, 180),
        ('visit_length', '3m_10m', 181, 600), ('visit_length', '10m_30m', 601, 1800),
        ('visit_length', '30m', 1801, NULL),
        ('step_length', '1_3', 1, 3), ('step_length', '4_6', 4, 6), ('step_length', '7_9', 7, 9),
        ('step_length', '10_30', 10, 30), ('step_length', '30_60', 31, 60), ('step_length', '60', 61, NULL)
    ) AS listed (measure, band, low, high)
),

task_objects AS (
    SELECT task_id,
           CASE WHEN json_valid(task_param) THEN IF(json_type(task_param) = 'OBJECT', task_param, NULL) END AS body
    FROM analysis_task
),

task_values AS (
    SELECT task_id, bool_and(type IN ('ARRAY', 'NULL')) AS all_arrays,
           map(list(key), list(nullif(value ->> 0, ''))) AS given
    FROM (SELECT task_id, key, type, value FROM task_objects, json_each(body)
          WHERE key IN ('startDate', 'endDate', 'startAge', 'endAge', 'endage', 'professionals', 'cities', 'sex',
                        'keywords', 'categoryIds')
          QUALIFY row_number() OVER (PARTITION BY task_id, key ORDER BY id DESC) = 1)
    GROUP BY task_id
),

task_statuses AS (
    SELECT task_id, given,
           CASE WHEN body IS NULL OR NOT coalesce(all_arrays, true) THEN 'bad_json'
                WHEN given['startDate'] IS NULL OR false IN [
                         regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001' AND TRY_CAST(day AS DATE) NOTNULL
                         FOR day IN [given['startDate'], given['endDate']] IF day NOTNULL] THEN 'bad_date'
                WHEN false IN [
                         regexp_full_match(age, '[+-]?\d+') AND TRY_CAST(age AS BIGINT) NOTNULL
                         FOR age IN [given['startAge'], coalesce(given['endAge'], given['endage'])] IF age NOTNULL]
                     THEN 'bad_age'
                ELSE 'ok' END AS status
    FROM task_objects LEFT JOIN task_values USING (task_id)
),

tasks AS (
    SELECT task_id, given['startDate'] AS first_date, given['endDate'] AS last_date,
           TRY_CAST(given['startAge'] AS BIGINT) AS start_age,
           TRY_CAST(coalesce(given['endAge'], given['endage']) AS BIGINT) AS end_age,
           [piece FOR piece IN string_split(given['professionals'], ',') IF piece <> ''] AS professionals,
           [piece FOR piece IN string_split(given['cities'], ',') IF piece <> ''] AS cities,
           given['sex'] AS wanted_sex,
           [piece FOR piece IN string_split(given['keywords'], ',') IF piece <> ''] AS keywords,
           [TRY_CAST(piece AS BIGINT) FOR piece IN string_split(given['categoryIds'], ',')
            IF regexp_full_match(piece, '[+-]?\d+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL] AS category_ids
    FROM task_statuses WHERE status = 'ok'
),

range_rows AS (
    SELECT task_id, actions.* FROM tasks JOIN actions ON date >= first_date AND date <= coalesce(last_date, date)
),

-- The same rows with only the columns of the log.
raw_range_rows AS (
    SELECT * EXCLUDE (acted_at, action_day, order_categories, order_products, pay_categories, pay_products)
    FROM range_rows
),

range_sessions AS (
    SELECT task_id, session_id, min(user_id) AS user_id, min(acted_at) AS start_time,
           date_diff('second', min(acted_at), max(acted_at)) AS visit_length, count(*) AS step_length,
           list_sort(list_distinct(list(nullif(search_keyword, '')))) AS searched,
           list_sort(list_distinct(list(click_category_id))) AS clicked
    FROM range_rows WHERE session_id <> '' GROUP BY task_id, session_id
),

known_sessions AS (
    SELECT range_sessions.*, age, professional, city, sex,
           start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age AS pass_age,
           professionals IS NULL OR list_contains(professionals, professional) AS pass_professional,
           cities IS NULL OR list_contains(cities, city) AS pass_city,
           wanted_sex IS NULL OR wanted_sex = sex AS pass_sex,
           keywords IS NULL OR list_has_any(keywords, searched) AS pass_keywords,
           category_ids IS NULL OR list_has_any(category_ids, clicked) AS pass_categories
    FROM range_sessions JOIN user_info USING (user_id) JOIN tasks USING (task_id)
),

cohort AS (
    SELECT *, start_time::DATE AS start_day, hour(start_time)::INT AS start_hour FROM known_sessions
    WHERE pass_age AND pass_professional AND pass_city AND pass_sex AND pass_keywords AND pass_categories
),

cohort_rows AS (
    SELECT * FROM range_rows SEMI JOIN cohort USING (task_id, session_id)
),

cohort_bands AS (
    SELECT tasks.task_id, measure, band, count(session_id) AS session_count,
           count(*) FILTER (IF(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high) AS sessions,
           ((sessions * 1000 // nullif(session_count, 0) + 5) // 10) / 100 AS ratio
    FROM tasks JOIN bands ON true LEFT JOIN cohort USING (task_id) GROUP BY 1, 2, 3
),

cohort_ratios AS (
    PIVOT (SELECT task_id, session_count, measure || '_' || band || '_ratio' AS name, ratio FROM cohort_bands)
    ON name IN ('visit_length_1s_3s_ratio', 'visit_length_4s_6s_ratio', 'visit_length_7s_9s_ratio',
                'visit_length_10s_30s_ratio', 'visit_length_30s_60s_ratio', 'visit_length_1m_3m_ratio',
                'visit_length_3m_10m_ratio', 'visit_length_10m_30m_ratio', 'visit_length_30m_ratio',
                'step_length_1_3_ratio', 'step_length_4_6_ratio', 'step_length_7_9_ratio',
                'step_length_10_30_ratio', 'step_length_30_60_ratio', 'step_length_60_ratio')
    USING first(ratio)
),

quotas AS (
    SELECT *, 100 // days AS day_quota, least(hour_sessions, hour_sessions * day_quota // day_sessions) AS quota
    FROM (SELECT task_id, start_day, start_hour, count(*) AS hour_sessions,
                 sum(count(*)) OVER (PARTITION BY task_id, start_day)::BIGINT AS day_sessions,
                 count(DISTINCT start_day) OVER (PARTITION BY task_id) AS days
          FROM cohort WHERE start_time IS NOT NULL GROUP BY 1, 2, 3)
),

-- The sample of the default size and seed.
drawn AS (
    SELECT *, row_number() OVER (PARTITION BY task_id, start_day, start_hour ORDER BY session_id)::INT AS draw_no
    FROM (SELECT *, hour_sessions AS stratum_sessions,
                 nullif(array_to_string(searched, ','), '') AS search_keywords,
                 nullif(array_to_string(clicked, ','), '') AS click_category_ids
          FROM cohort JOIN quotas USING (task_id, start_day, start_hour)
          QUALIFY quota >= row_number() OVER (
              PARTITION BY task_id, start_day, start_hour ORDER BY md5('42:' || session_id)))
),

cohort_ranking AS (
    SELECT *, row_number() OVER (PARTITION BY task_id
                                 ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT
              AS category_rank
    FROM (SELECT task_id, category_id, count(*) FILTER (kind = 'click') AS click_count,
                 count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
          FROM (SELECT task_id, 'click' AS kind, click_category_id AS category_id FROM cohort_rows
                UNION ALL SELECT task_id, 'order', unnest(order_categories) FROM cohort_rows
                UNION ALL SELECT task_id, 'pay', unnest(pay_categories) FROM cohort_rows)
          WHERE category_id IS NOT NULL GROUP BY 1, 2)
),

cohort_session_clicks AS (
    SELECT task_id, category_id, category_rank, session_id, count(*) AS click_count,
           row_number() OVER (PARTITION BY task_id, category_id ORDER BY count(*) DESC, session_id)::INT AS session_rank
    FROM (SELECT task_id, click_category_id AS category_id, session_id FROM cohort_rows)
    JOIN cohort_ranking USING (task_id, category_id) GROUP BY 1, 2, 3, 4
),

best_sessions AS (
    SELECT task_id, category_id, session_rank, session_id, click_count
    FROM cohort_session_clicks WHERE category_rank <= 10 AND session_rank <= 10
),

sample_rows AS (
    SELECT raw_range_rows.* FROM raw_range_rows JOIN drawn USING (task_id, session_id)
),

best_session_rows AS (
    SELECT raw_range_rows.* FROM raw_range_rows JOIN best_sessions USING (task_id, session_id)
),

details AS (
    SELECT * EXCLUDE (date) FROM sample_rows UNION ALL SELECT * EXCLUDE (date) FROM best_session_rows
),

result_sizes AS (
    SELECT task_id,
           (SELECT count(*) FROM cohort WHERE task_id = tasks.task_id) AS session_count,
           (SELECT count(*) FROM drawn WHERE task_id = tasks.task_id) AS sample_rows,
           (SELECT least(count(*), 10) FROM cohort_ranking WHERE task_id = tasks.task_id) AS category_rows,
           (SELECT count(*) FROM best_sessions WHERE task_id = tasks.task_id) AS top_session_rows,
           (SELECT count(*) FROM details WHERE task_id = tasks.task_id) AS detail_rows
    FROM tasks
),

-- Each user's deciding change.
last_changes AS (
    SELECT * FROM user_info_change
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
),

feed_objects AS (
    SELECT DISTINCT message_id, received_at,
           CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM action_feed
),

-- One row per message; fields maps the names in an accepted payload to their text.
messages AS (
    SELECT message_id, received_at, body IS NOT NULL AND coalesce(well_typed, true) AS accepted,
           IF(well_typed, texts, NULL) AS fields
    FROM feed_objects LEFT JOIN (
        SELECT message_id, map(list(key), list(value ->> '$')) AS texts,
               bool_and(key NOT IN ('user_id', 'page_id', 'click_category_id', 'click_product_id') OR type = 'NULL'
                        OR type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value ->> '$' AS BIGINT) NOTNULL) AS well_typed
        FROM (SELECT message_id, key, type, value FROM feed_objects, json_each(body)
              QUALIFY row_number() OVER (PARTITION BY message_id, key ORDER BY id DESC) = 1)
        GROUP BY message_id) USING (message_id)
)
