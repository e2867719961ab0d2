WITH grouped AS (
    SELECT task_id, user_id, (task_id, session_id) IN (SELECT (task_id, session_id) FROM cohort) AS is_member,
           ((task_id, session_id) IN (SELECT (task_id, session_id) FROM range_rows
                                      WHERE order_category_ids NOTNULL AND session_id NOTNULL))::INT AS converts
    FROM known_sessions),
residuals AS (
    SELECT *, IF(is_member, 1, -1) * (converts - avg(converts) OVER own) / count(*) OVER own AS residual
    FROM grouped WINDOW own AS (PARTITION BY task_id, is_member)),
errors AS (
    SELECT task_id, sqrt(sum(of_user * of_user)) AS error
    FROM (SELECT task_id, sum(residual) AS of_user FROM residuals GROUP BY task_id, user_id) GROUP BY task_id)
SELECT task_id, count(*) FILTER (is_member) AS cohort_sessions, count(*) FILTER (NOT is_member) AS rest_sessions,
       avg(converts) FILTER (is_member) AS cohort_rate, avg(converts) FILTER (NOT is_member) AS rest_rate,
       cohort_rate - rest_rate AS difference, IF(difference IS NULL, NULL, any_value(error)) AS standard_error,
       CASE WHEN difference IS NULL THEN 'untestable' WHEN difference > 1.96 * standard_error THEN 'higher'
            WHEN difference < -1.96 * standard_error THEN 'lower' ELSE 'unclear' END AS verdict
FROM tasks LEFT JOIN grouped USING (task_id) LEFT JOIN errors USING (task_id)
GROUP BY task_id
