WITH horizons AS (
    SELECT order_id, order_date, date_trunc('week', order_date)::DATE AS order_week,
           unnest([7, 14, 30, 60, 90]) AS within_days
    FROM current_orders
    WHERE order_date IS NOT NULL
)
SELECT order_week, within_days, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (return_date - order_date BETWEEN 0 AND within_days)
           AS n_returned,
       n_returned / n_orders AS return_rate,
       coalesce(order_week + 6 + within_days <= (SELECT max(landed_at)::DATE FROM return_lines),
                false) AS matured
FROM horizons LEFT JOIN return_lines USING (order_id)
GROUP BY order_week, within_days
