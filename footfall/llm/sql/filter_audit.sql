WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5),
fates AS (
    SELECT *, contains(fails, filter_order[step]) AS failing,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps)
SELECT part, filter_order, step,
       count(*) FILTER (NOT gone AND NOT failing) AS kept,
       count(*) FILTER (NOT gone AND failing) AS removed,
       count(*) FILTER (gone AND failing) AS redundant,
       count(*) FILTER (fails = filter_order[step]) AS unique_fails,
       count(*) FILTER (NOT gone AND failing AND quality = 1) AS good_lost,
       count(*) FILTER (NOT gone AND failing AND toxic = 1) AS toxic_lost,
       (sum(count(*) FILTER (NOT gone AND failing)) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step
