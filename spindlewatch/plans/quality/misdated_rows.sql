SELECT path, file_day, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND day <> file_day) AS other_day_rows,
       count(*) FILTER (is_data AND day IS NULL) AS undated_rows
FROM (
    SELECT path, try_cast(regexp_extract(path, '(^|/)(\d{4}-\d\d-\d\d)[^/]*$', 2) AS DATE) AS file_day,
           try_cast(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           line_no > 1 AND text <> '' AS is_data
    FROM text_lines WHERE path LIKE '%.csv'
)
GROUP BY ALL
