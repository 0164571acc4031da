SELECT * EXCLUDE (order_landed_at, return_landed_at),
       order_landed_at >= DATE '2024-10-01' OR EXISTS (
           SELECT 1 FROM feed_lines late
           WHERE late.order_id = s.order_id AND late.landed_at >= DATE '2024-10-01') AS revised
FROM traced_snapshot s
