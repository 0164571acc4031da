WITH complete AS (
    SELECT batch_id, a.bucket_name AS bucket_orders, a.object_key AS key_orders,
           b.bucket_name AS bucket_returns, b.object_key AS key_returns
    FROM deliveries a JOIN deliveries b USING (batch_id)
    WHERE a.feed = 'orders' AND a.newest_of_batch AND b.feed = 'returns' AND b.newest_of_batch
)
SELECT batch_id, key_orders IS NOT NULL AS both_exist,
       bucket_orders, key_orders, bucket_returns, key_returns
FROM (SELECT DISTINCT batch_id FROM deliveries WHERE batch_id IS NOT NULL)
LEFT JOIN complete USING (batch_id)
