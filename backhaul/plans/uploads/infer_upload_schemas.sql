WITH names AS (
    SELECT upload_id, feed, generate_subscripts(header, 1)::INTEGER AS ordinal,
           unnest(header) AS column_name
    FROM upload_files
),
cells AS (
    SELECT names.*, nullif(fields[ordinal], '') AS cell,
           regexp_full_match(cell, '[+-]?\d+') AS whole,
           cell >= '0001' AND try_cast(cell AS TIMESTAMP) IS NOT NULL AS real_time
    FROM names LEFT JOIN upload_records USING (upload_id, feed)
)
SELECT upload_id, feed, ordinal, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(cell AS INTEGER)) FILTER (whole) THEN 'int'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?0*\d{1,38}')) THEN 'decimal'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               THEN 'double'
           WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
           WHEN count(*) FILTER (real_time AND regexp_full_match(cell, '\d{4}-\d\d-\d\d'))
               THEN 'date'
           WHEN count(*) FILTER (real_time AND regexp_full_match(
               cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) THEN 'timestamp'
           ELSE 'string' END AS data_type,
       count(cell) AS n_filled
FROM cells
GROUP BY upload_id, feed, ordinal, column_name
