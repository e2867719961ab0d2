SELECT task_id, category_rank, category_id, cohort_ranking.click_count, order_count, pay_count,
       coalesce(session_rank, 0) AS session_rank, session_id, coalesce(best_sessions.click_count, 0) AS session_clicks
FROM cohort_ranking LEFT JOIN best_sessions USING (task_id, category_id)
WHERE category_rank <= 10
