WITH entries AS (
    SELECT 'click' AS kind, click_category_id AS category_id, click_product_id AS product_id FROM actions
    WHERE click_category_id IS NOT NULL AND click_product_id IS NOT NULL
    UNION ALL SELECT 'order', unnest(order_categories), unnest(order_products) FROM actions
    WHERE len(order_categories) = len(order_products)
    UNION ALL SELECT 'pay', unnest(pay_categories), unnest(pay_products) FROM actions
    WHERE len(pay_categories) = len(pay_products))
SELECT category_id, row_number() OVER (
           PARTITION BY category_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id)::INT
           AS product_rank,
       product_id, click_count, order_count, pay_count
FROM (SELECT category_id, product_id, count(*) FILTER (kind = 'click') AS click_count,
             count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
      FROM entries GROUP BY 1, 2)
QUALIFY product_rank <= 10
