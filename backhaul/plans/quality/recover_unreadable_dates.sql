WITH bare AS (
    SELECT feed, file_id, line_no, date_text, landed_at::DATE AS landed_on,
           translate(regexp_replace(trim(date_text, ' '), '[ T]\d\d?:[0-9:.]+Z?$', ''), '/.', '--')
               AS digits
    FROM feed_lines
    WHERE date_text IS NOT NULL AND event_date IS NULL
),
readings AS (
    SELECT *, regexp_full_match(digits, '\d\d?-\d\d?-[1-9]\d{3}') AS year_last,
           CASE WHEN regexp_full_match(digits, '[1-9]\d{3}(-\d\d?-\d\d?|\d{4})')
                THEN try_strptime(digits, ['%Y-%m-%d', '%Y%m%d'])::DATE END AS year_first,
           CASE WHEN year_last THEN try_strptime(digits, '%d-%m-%Y')::DATE END AS day_first,
           CASE WHEN year_last THEN try_strptime(digits, '%m-%d-%Y')::DATE END AS month_first
    FROM bare
),
habits AS (
    SELECT feed, file_id,
           count(month_first) > count(day_first) OR count(month_first) = count(day_first)
               AND sum(abs(landed_on - month_first)) < sum(abs(landed_on - day_first)) AS by_month
    FROM readings
    GROUP BY feed, file_id
)
SELECT feed, file_id, line_no, date_text,
       CASE WHEN year_first IS NOT NULL THEN 'year_first'
            WHEN month_first IS NOT NULL AND (by_month OR day_first IS NULL) THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first' END AS layout,
       coalesce(year_first, if(layout = 'month_first', month_first, day_first)) AS recovered_date
FROM readings JOIN habits USING (feed, file_id)
