SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN TRY_CAST(date AS DATE) END
           AS load_date,
       user_id, session_id, page_id, acted_at AS action_time, nullif(search_keyword, '') AS search_keyword,
       click_category_id, click_product_id, order_categories AS order_category_ids,
       order_products AS order_product_ids, pay_categories AS pay_category_ids, pay_products AS pay_product_ids
FROM actions WHERE session_id <> ''
