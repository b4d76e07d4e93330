WITH files AS (SELECT DISTINCT string_split(path, '/')[3] AS name, path FROM day_file_lines),
edges AS (
    (SELECT 'head' AS side, * FROM day_file_lines
     WHERE line_no > 1 AND path = (SELECT path FROM files ORDER BY name, path LIMIT 1)
     ORDER BY line_no LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM day_file_lines
     WHERE line_no > 1 AND path = (SELECT path FROM files ORDER BY name DESC, path DESC LIMIT 1)
     ORDER BY line_no DESC LIMIT 5)
)
SELECT side, line_no, path, coalesce(pieces[1], '') AS date, coalesce(pieces[2], '') AS serial_number,
       coalesce(pieces[3], '') AS model, coalesce(pieces[4], '') AS capacity_bytes, coalesce(pieces[5], '') AS failure
FROM edges
