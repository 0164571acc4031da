SELECT feed, file_id, count(*) AS n_rows, count(*) - count(date_text) AS n_blank,
       count(*) FILTER (bad) AS n_bad,
       min(line_no) FILTER (bad) AS first_bad_line,
       arg_min(date_text, line_no) FILTER (bad) AS first_bad_value,
       min(event_date) AS min_date, max(event_date) AS max_date, n_bad = 0 AS accepted
FROM (SELECT *, date_text IS NOT NULL AND event_date IS NULL AS bad FROM feed_lines)
GROUP BY feed, file_id
