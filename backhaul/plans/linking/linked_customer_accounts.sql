WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, nullif(order_id, 'PENDING') AS order_id
    FROM order_lines
    WHERE trim(customer_id, ' ') <> '' AND customer_id <> 'GUEST'
),
links AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
    FROM holders a JOIN holders b USING (order_id)
),
reachable(src, dst) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT reachable.src, links.dst FROM reachable JOIN links ON links.src = reachable.dst
)
SELECT src AS customer_id, min(dst) AS group_id, count(*) AS group_size FROM reachable GROUP BY src
