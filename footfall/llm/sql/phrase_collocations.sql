WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size FROM pieces),
grams AS (SELECT lang, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS gram
          FROM worded),
counts AS (SELECT lang, size, gram, count(*) AS f FROM grams GROUP BY ALL),
candidates AS (SELECT * FROM counts WHERE size > 1 AND f >= 10),
around AS (SELECT lang, f, unnest([gram[1:2], gram[2:3]]) AS gram FROM candidates WHERE size = 3),
cuts AS (
    SELECT *, unnest(range(1, size)) AS k FROM candidates c
    WHERE NOT EXISTS (FROM around WHERE around.lang = c.lang AND around.gram = c.gram AND 100 * around.f >= 50 * c.f)),
scored AS (
    SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[1:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:c.size]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
