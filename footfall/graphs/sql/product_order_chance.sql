WITH RECURSIVE
steps AS (
    SELECT product_id, lead(product_id) OVER path AS next_product, lead(is_order) OVER path AS next_is_order
    FROM (SELECT session_id, acted_at, false AS is_order, click_product_id AS product_id FROM timed_steps
          WHERE click_product_id IS NOT NULL
          UNION ALL SELECT session_id, acted_at, true, NULL FROM timed_steps WHERE order_category_ids IS NOT NULL)
    WINDOW path AS (PARTITION BY session_id ORDER BY acted_at, is_order, product_id)
    QUALIFY product_id IS NOT NULL),
chances (moves, product_id, clicks, chance) AS (
    SELECT 1, product_id, count(*), avg((next_is_order IS TRUE)::INT) FROM steps GROUP BY product_id
    UNION ALL
    SELECT own.moves + 1, product_id, count(*), avg(IF(next_is_order, 1, coalesce(onward.chance, 0)))
    FROM steps JOIN chances own USING (product_id)
    LEFT JOIN (SELECT product_id AS next_product, chance FROM chances) onward USING (next_product)
    WHERE own.moves < 20 GROUP BY own.moves, product_id)
SELECT product_id, clicks,
       max(chance) FILTER (moves = 1) AS direct_chance, max(chance) FILTER (moves = 20) AS order_chance
FROM chances GROUP BY product_id, clicks
