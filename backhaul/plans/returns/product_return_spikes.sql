WITH weekly AS (
    SELECT product_id, date_trunc('week', return_date)::DATE AS return_week,
           count(DISTINCT order_id) AS n_returned
    FROM current_orders JOIN return_lines USING (order_id)
    WHERE product_id IS NOT NULL AND return_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.product_id, w.return_week, w.n_returned,
       coalesce(sum(earlier.n_returned), 0) / 8 AS baseline,
       w.n_returned >= 5 AND w.n_returned > 3 * baseline AS is_spike
FROM weekly w
LEFT JOIN weekly earlier
    ON earlier.product_id = w.product_id AND w.return_week - earlier.return_week BETWEEN 7 AND 56
GROUP BY w.product_id, w.return_week, w.n_returned
