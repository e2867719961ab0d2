WITH lags AS (
    SELECT action_day AS order_day, date_diff('second', acted_at, (
        SELECT min(acted_at) FROM user_steps
        WHERE user_id = placed.user_id AND acted_at >= placed.acted_at
          AND list_sort(pay_products) = list_sort(placed.order_products))) AS seconds
    FROM user_steps placed WHERE len(order_products) > 0)
SELECT order_day, count(*) AS orders, count(seconds) AS paid_orders,
       count(*) FILTER (seconds <= 1800) AS paid_within_30m, count(*) FILTER (seconds <= 86400) AS paid_within_24h,
       median(seconds) AS median_lag_seconds
FROM lags GROUP BY 1
