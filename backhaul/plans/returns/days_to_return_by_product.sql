WITH delays AS (
    SELECT product_id, min(return_date - order_date)::INTEGER AS days
    FROM current_orders JOIN return_lines USING (order_id)
    WHERE product_id IS NOT NULL AND return_date >= order_date
    GROUP BY order_id, product_id
)
SELECT product_id, count(*) AS n_returned, avg(days) AS mean_days,
       list(days ORDER BY days)[ceil(0.5 * count(*))::BIGINT] AS p50_days,
       list(days ORDER BY days)[ceil(0.9 * count(*))::BIGINT] AS p90_days,
       max(days) AS max_days
FROM delays
GROUP BY product_id
