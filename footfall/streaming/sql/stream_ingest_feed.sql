SELECT message_id, received_at::DATE::VARCHAR AS load_date, accepted,
       fields['user_id']::BIGINT AS user_id, fields['session_id'] AS session_id, fields['page_id']::BIGINT AS page_id,
       fields['action_time'] AS action_time, fields['search_keyword'] AS search_keyword,
       fields['click_category_id']::BIGINT AS click_category_id, fields['click_product_id']::BIGINT AS click_product_id,
       fields['order_category_ids'] AS order_category_ids, fields['order_product_ids'] AS order_product_ids,
       fields['pay_category_ids'] AS pay_category_ids, fields['pay_product_ids'] AS pay_product_ids
FROM messages
