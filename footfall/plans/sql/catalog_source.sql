SELECT table_name, count(*) AS table_rows, count(DISTINCT user_id) AS users
FROM (SELECT 'user_visit_action' AS table_name, user_id FROM user_visit_action
      UNION ALL SELECT 'user_info', user_id FROM user_info)
GROUP BY table_name
