SELECT path, loaded_in_run, count(in_day_file) AS table_rows, count(*) FILTER (failure = 1) AS failures
FROM (
    SELECT path, CASE WHEN max(modified_at) < '2026-01-01' THEN 1 ELSE 2 END AS loaded_in_run
    FROM day_file_lines GROUP BY path
)
LEFT JOIN positional_rows USING (path)
GROUP BY ALL
