WITH RECURSIVE files AS (
    SELECT file_id, count(DISTINCT order_id) AS n_ids, max(landed_at) AS landed_at
    FROM order_lines
    GROUP BY file_id
),
members AS (SELECT DISTINCT file_id, order_id, n_ids FROM order_lines JOIN files USING (file_id)),
links AS (
    SELECT a.file_id AS src, b.file_id AS dst
    FROM members a JOIN members b USING (order_id)
    GROUP BY a.file_id, b.file_id, a.n_ids, b.n_ids
    HAVING 5 * count(*) >= 4 * (a.n_ids + b.n_ids - count(*))
),
reachable(src, dst) AS (
    SELECT file_id, file_id FROM files
    UNION
    SELECT reachable.src, links.dst FROM reachable JOIN links ON links.src = reachable.dst
)
SELECT a.file_id, a.n_ids, min(b.file_id) AS family_id, count(*) AS family_size,
       a.file_id = last(b.file_id ORDER BY b.landed_at, b.file_id) AS is_newest
FROM reachable JOIN files a ON a.file_id = src JOIN files b ON b.file_id = dst
GROUP BY a.file_id, a.n_ids
