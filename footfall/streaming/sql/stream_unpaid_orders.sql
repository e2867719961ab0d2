SELECT DISTINCT user_id, acted_at AS order_time, array_to_string(list_sort(order_products), ',') AS product_ids,
       len(order_products)::INT AS articles
FROM user_steps placed
WHERE len(order_products) > 0 AND NOT EXISTS (
    FROM user_steps WHERE user_id = placed.user_id AND list_sort(pay_products) = list_sort(placed.order_products)
                      AND acted_at BETWEEN placed.acted_at AND placed.acted_at + INTERVAL 30 MINUTE)
