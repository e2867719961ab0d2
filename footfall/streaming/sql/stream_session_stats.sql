SELECT measure, band,
       count(*) FILTER (IF(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high) AS sessions,
       count(session_id) AS session_count, ((sessions * 1000 // nullif(session_count, 0) + 5) // 10) / 100 AS ratio
FROM bands LEFT JOIN all_sessions ON true GROUP BY 1, 2
