SELECT start_time::DATE AS start_day, measure, band,
       count(*) FILTER (IF(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high) AS sessions,
       count(*) AS day_sessions
FROM all_sessions JOIN bands ON start_time IS NOT NULL GROUP BY 1, 2, 3
