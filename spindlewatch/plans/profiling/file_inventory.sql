WITH files AS (
    SELECT path, string_split(path, '/') AS parts, sum(strlen(line) + 1) AS size FROM snapshot_lines GROUP BY path
),
folders AS (
    SELECT parts[1] AS folder, 1 AS depth, * FROM files WHERE len(parts) > 1
    UNION ALL
    SELECT parts[1] || '/' || parts[2], 2, * FROM files WHERE len(parts) > 2
)
SELECT folder, depth, count(*) AS files, count(*) FILTER (path LIKE '%.csv') AS csv_files,
       sum(size)::BIGINT AS total_bytes, (row_number() OVER (ORDER BY total_bytes, folder))::INT AS list_no
FROM folders GROUP BY folder, depth
