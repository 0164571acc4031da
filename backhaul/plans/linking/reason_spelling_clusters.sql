WITH RECURSIVE spellings AS (
    SELECT spelling, count(*) AS n_rows, row_number() OVER (ORDER BY spelling) AS id
    FROM return_lines
    WHERE spelling IS NOT NULL
    GROUP BY spelling
),
deletions AS (
    SELECT id, place, md5(left(spelling, place - 1) || substr(spelling, place + 1)) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(spelling))) AS place FROM spellings)
),
one_way AS (
    SELECT a.id AS src, b.id AS dst FROM deletions a JOIN deletions b USING (place, rest)
    UNION
    SELECT a.id, b.id FROM deletions a JOIN spellings b ON a.rest = md5(b.spelling)
),
links AS (SELECT src, dst FROM one_way UNION SELECT dst, src FROM one_way),
reachable(src, dst) AS (
    SELECT id, id FROM spellings
    UNION
    SELECT reachable.src, links.dst FROM reachable JOIN links ON links.src = reachable.dst
)
SELECT a.spelling, first(b.spelling ORDER BY b.n_rows DESC, b.spelling) AS canonical_reason,
       a.n_rows, sum(b.n_rows)::BIGINT AS cluster_rows
FROM reachable JOIN spellings a ON a.id = src JOIN spellings b ON b.id = dst
GROUP BY a.spelling, a.n_rows
