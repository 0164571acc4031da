WITH firsts AS (
    SELECT batch_id, min(modified_at) FILTER (feed = 'orders') AS orders_at,
           min(modified_at) FILTER (feed = 'returns') AS returns_at,
           coalesce(abs(epoch_us(orders_at) - epoch_us(returns_at)) <= 150000000, false) AS ready
    FROM deliveries
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT batch_id, 'both' AS feeds, 'ready' AS status, orders_at, returns_at FROM firsts WHERE ready
UNION ALL
SELECT batch_id, 'orders', 'timed_out', orders_at, NULL
FROM firsts WHERE NOT ready AND orders_at IS NOT NULL
UNION ALL
SELECT batch_id, 'returns', 'timed_out', NULL, returns_at
FROM firsts WHERE NOT ready AND returns_at IS NOT NULL
