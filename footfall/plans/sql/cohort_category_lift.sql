WITH in_cohort AS (
    SELECT task_id, click_category_id AS category_id, count(*) AS cohort_clicks,
           count(*) / sum(count(*)) OVER (PARTITION BY task_id) AS cohort_share
    FROM cohort_rows WHERE click_category_id IS NOT NULL GROUP BY 1, 2),
in_range AS (
    SELECT task_id, click_category_id AS category_id, count(*) AS range_clicks,
           count(*) / sum(count(*)) OVER (PARTITION BY task_id) AS range_share
    FROM range_rows WHERE click_category_id IS NOT NULL GROUP BY 1, 2)
SELECT task_id,
       row_number() OVER (
           PARTITION BY task_id ORDER BY cohort_clicks / range_clicks DESC, cohort_clicks DESC, category_id)::INT
           AS lift_rank,
       category_id, cohort_clicks, range_clicks, cohort_share / range_share AS lift
FROM in_cohort JOIN in_range USING (task_id, category_id)
WHERE cohort_clicks >= 5 QUALIFY lift_rank <= 10
