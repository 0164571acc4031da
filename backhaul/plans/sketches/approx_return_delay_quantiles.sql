WITH delays AS (
    SELECT unnest([strftime(order_date, '%Y-%m'), 'all']) AS order_month,
           (return_date - order_date)::INTEGER AS days
    FROM snapshot
    WHERE days IS NOT NULL
),
sorted AS (
    SELECT order_month, unnest([25, 50, 75, 90, 99]) AS pct, count(*) AS n_rows,
           list(days ORDER BY days) AS ascending
    FROM delays
    GROUP BY order_month
)
SELECT order_month, pct, n_rows, ascending[(n_rows * pct + 99) // 100] AS delay_days FROM sorted
