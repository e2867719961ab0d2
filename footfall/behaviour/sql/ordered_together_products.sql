WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT basket, unnest(list_distinct(order_products)) AS product_id
          FROM (SELECT row_number() OVER () AS basket, order_products FROM actions)))
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS pair_rank,
       b.product_id AS other_product_id, count(*) AS together, count(*) / a.holders AS confidence
FROM members a JOIN members b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holders QUALIFY pair_rank <= 5
