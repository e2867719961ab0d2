WITH checked AS (
    SELECT *, coalesce(session_id, '') = '' AS lacks_session, acted_at IS NULL AS lacks_time,
           false IN [regexp_full_match(piece, '[+-]?\d+') AND TRY_CAST(piece AS BIGINT) NOTNULL
                     FOR piece IN string_split(concat_ws(',', '0', order_category_ids, order_product_ids,
                                                         pay_category_ids, pay_product_ids), ',')] AS broken_list
    FROM actions)
SELECT coalesce(nullif(date, ''), 'unknown') AS load_date, count(*) AS action_rows,
       count(*) FILTER (lacks_session) AS no_session, count(*) FILTER (lacks_time) AS bad_time,
       count(*) FILTER (broken_list) AS bad_list,
       count(*) FILTER (lacks_session OR lacks_time OR broken_list) AS rejected_rows,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
       count(*) FILTER ((click_category_id IS NULL) <> (click_product_id IS NULL)) AS half_click
FROM checked GROUP BY 1
