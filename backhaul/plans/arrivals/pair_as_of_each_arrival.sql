WITH newest_per_instant AS (
    SELECT *, CASE feed WHEN 'orders' THEN 'returns' ELSE 'orders' END AS serves
    FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY feed, modified_at ORDER BY object_key DESC, file_id DESC) = 1
)
SELECT d.file_id, d.feed, d.modified_at, p.file_id AS partner_file_id,
       (epoch_us(d.modified_at) - epoch_us(p.modified_at)) // 1000000 AS partner_age_seconds,
       coalesce(d.batch_id = p.batch_id, false) AS same_batch
FROM deliveries d
ASOF LEFT JOIN newest_per_instant p ON d.feed = p.serves AND d.modified_at >= p.modified_at
