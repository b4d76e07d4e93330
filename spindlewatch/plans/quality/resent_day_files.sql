SELECT path, first(path) OVER (PARTITION BY content ORDER BY landed_at, path) AS original_path, data_lines
FROM (
    SELECT path, count(*) AS data_lines, max(modified_at) AS landed_at,
           string_agg(line_no || ':' || text, chr(10) ORDER BY line_no) AS content
    FROM text_lines WHERE line_no > 1 AND text <> '' GROUP BY path
)
QUALIFY path <> original_path
