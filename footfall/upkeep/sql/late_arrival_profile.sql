SELECT action_day, days_late, count(*) AS actions, count(DISTINCT nullif(session_id, '')) AS sessions,
       max(arrived) AS complete_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY action_day ORDER BY days_late) AS arrived
      FROM (SELECT *, (TRY_CAST(date AS DATE) - action_day)::INT AS days_late FROM actions
            WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001')
      WHERE days_late IS NOT NULL)
GROUP BY 1, 2
