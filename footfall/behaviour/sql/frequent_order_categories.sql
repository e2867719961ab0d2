WITH members AS (
    SELECT *, count(DISTINCT session_id) OVER () AS total, count(*) OVER (PARTITION BY item) / total AS share
    FROM (SELECT DISTINCT session_id, unnest(order_categories) AS item FROM actions WHERE session_id <> '')),
pairs AS (
    SELECT session_id, [a.item, b.item] AS items, a.share * b.share AS by_chance, a.total
    FROM members a JOIN members b USING (session_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= greatest(2, a.total / 500)),
triples AS (
    SELECT session_id, list_append(items, item), by_chance * share, pairs.total
    FROM pairs JOIN members USING (session_id) WHERE items[2] < item)
SELECT array_to_string(items, ',') AS category_ids, len(items)::INT AS set_size, count(*) AS baskets,
       count(*) / total AS support, support / by_chance AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY items, by_chance, total HAVING count(*) >= greatest(2, total / 500)
