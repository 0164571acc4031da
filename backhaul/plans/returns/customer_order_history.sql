WITH dated AS (
    SELECT order_id, customer_id, order_date,
           (SELECT min(return_date) FROM return_lines r WHERE r.order_id = o.order_id)
               AS returned_on
    FROM current_orders o
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
history AS (
    SELECT d.customer_id, d.order_date, count(earlier.order_id) AS prior_orders,
           count(*) FILTER (earlier.returned_on < d.order_date) AS prior_returns,
           (d.order_date - max(earlier.order_date))::INTEGER AS days_since_previous
    FROM (SELECT DISTINCT customer_id, order_date FROM dated) d
    LEFT JOIN dated earlier
        ON earlier.customer_id = d.customer_id AND earlier.order_date < d.order_date
    GROUP BY d.customer_id, d.order_date
)
SELECT order_id, customer_id, order_date, prior_orders, prior_returns, days_since_previous
FROM dated JOIN history USING (customer_id, order_date)
