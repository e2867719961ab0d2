WITH RECURSIVE
seen AS (SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM seen a JOIN seen b USING (session_id) WHERE session_id <> ''),
reached (user_id, other) AS (
    SELECT user_id, user_id FROM seen
    UNION SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
