WITH daily AS (
    SELECT event_date AS activity_date,
           count(DISTINCT order_id) FILTER (feed = 'orders') AS n_orders,
           count(DISTINCT order_id) FILTER (feed = 'returns') AS n_returns
    FROM feed_lines
    WHERE order_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY event_date
)
SELECT *, (sum(n_orders) OVER seven_days)::BIGINT AS orders_7d,
       (sum(n_returns) OVER seven_days)::BIGINT AS returns_7d
FROM daily
WINDOW seven_days AS (ORDER BY activity_date RANGE INTERVAL 6 DAYS PRECEDING)
