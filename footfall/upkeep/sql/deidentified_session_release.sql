WITH timed AS (SELECT * FROM all_sessions WHERE start_time IS NOT NULL),
people AS (
    SELECT user_id, coalesce(sex, '') AS sex, IF(age BETWEEN 0 AND 119, (age // 10 * 10)::VARCHAR, '') AS age_group,
           coalesce(city, '') AS city, coalesce(professional, '') AS professional
    FROM user_info SEMI JOIN timed USING (user_id)),
at_0 AS (SELECT *, IF(count(*) OVER (PARTITION BY sex, age_group, city, professional) >= 10, 0, NULL) AS by_0
         FROM people),
at_1 AS (SELECT *, coalesce(by_0, IF(count(*) OVER (PARTITION BY by_0, sex, age_group, city) >= 10, 1, NULL)) AS by_1
         FROM at_0),
at_2 AS (SELECT *, coalesce(by_1, IF(count(*) OVER (PARTITION BY by_1, sex, age_group) >= 10, 2, NULL)) AS by_2
         FROM at_1),
at_3 AS (SELECT *, coalesce(by_2, IF(count(*) OVER (PARTITION BY by_2, sex) >= 10, 3, NULL)) AS by_3 FROM at_2),
at_4 AS (SELECT *, coalesce(by_3, IF(count(*) OVER (PARTITION BY by_3) >= 10, 4, NULL)) AS level FROM at_3),
shown AS (
    SELECT user_id, level, IF(level < 4, sex, '*') AS sex, IF(level < 3, age_group, '*') AS age_group,
           IF(level < 2, city, '*') AS city, IF(level < 1, professional, '*') AS professional
    FROM at_4 WHERE level IS NOT NULL)
SELECT level, sex, age_group, city, professional, profile_users, start_time::DATE AS start_day, visit_length,
       step_length, orders > 0 AS ordered
FROM (SELECT *, count(*) OVER (PARTITION BY level, sex, age_group, city, professional) AS profile_users FROM shown)
JOIN timed USING (user_id)
