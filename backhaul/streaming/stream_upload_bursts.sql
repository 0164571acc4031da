WITH gaps AS (
    SELECT *, epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER (
        PARTITION BY batch_id ORDER BY modified_at) AS gap
    FROM deliveries
    WHERE batch_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 150000000) OVER (PARTITION BY batch_id ORDER BY modified_at)
        AS burst
    FROM gaps
)
SELECT batch_id, min(modified_at) AS first_at, max(modified_at) AS last_at,
       count(*) FILTER (feed = 'orders') AS orders_files,
       count(*) FILTER (feed = 'returns') AS returns_files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY batch_id, burst
