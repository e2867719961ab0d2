WITH seen AS (
    SELECT acted_at, unnest(products) AS product_id,
           unnest(IF(len(products) = len(categories), categories, [])) AS named
    FROM (SELECT acted_at, [click_product_id] AS products, [click_category_id] AS categories FROM actions
          UNION ALL SELECT acted_at, order_products, order_categories FROM actions
          UNION ALL SELECT acted_at, pay_products, pay_categories FROM actions)),
filed AS (
    SELECT product_id, named AS category_id FROM seen WHERE named NOTNULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, named) = 1)
SELECT product_id, category_id, list_sort(list_distinct(list(nullif(named, category_id)))) AS other_category_ids,
       count(*) AS sightings, count(*) FILTER (named <> category_id) AS misfiled,
       count(*) FILTER (named IS NULL) AS unfiled, min(acted_at) AS first_seen, max(acted_at) AS last_seen
FROM seen LEFT JOIN filed USING (product_id) WHERE product_id NOTNULL GROUP BY 1, 2
