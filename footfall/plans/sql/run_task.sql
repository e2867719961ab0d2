SELECT task_id, category_id, cohort_ranking.click_count, order_count, pay_count,
       count(session_id) AS top_sessions, coalesce(sum(best_sessions.click_count), 0)::BIGINT AS top_session_clicks,
       session_count, sample_rows AS sampled_sessions, detail_rows
FROM cohort_ranking JOIN result_sizes USING (task_id) LEFT JOIN best_sessions USING (task_id, category_id)
WHERE task_id = 2 AND category_rank <= 10
GROUP BY ALL
