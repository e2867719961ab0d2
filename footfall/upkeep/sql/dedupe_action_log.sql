SELECT coalesce(nullif(date, ''), 'unknown') AS load_date, count(*) AS input_rows,
       count(*) FILTER (copy_no = 1) AS kept_rows, count(*) FILTER (copy_no > 1) AS removed_rows
FROM (SELECT date, row_number() OVER (
          PARTITION BY user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
                       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
          ORDER BY date NULLS LAST) AS copy_no
      FROM user_visit_action)
GROUP BY 1
