WITH judged AS (
    SELECT f.batch_id,
           EXISTS (SELECT 1 FROM order_lines o WHERE o.order_id = r.order_id) AS known,
           EXISTS (SELECT 1 FROM order_lines o JOIN feed_files g USING (file_id)
                   WHERE o.order_id = r.order_id AND g.batch_id = f.batch_id) AS in_batch
    FROM return_lines r JOIN feed_files f USING (file_id)
    WHERE f.batch_id IS NOT NULL
)
SELECT batch_id, count(*) AS n_returns, count(*) FILTER (in_batch) AS n_same_batch,
       count(*) FILTER (known AND NOT in_batch) AS n_elsewhere,
       count(*) FILTER (NOT known) AS n_nowhere
FROM judged
GROUP BY batch_id
