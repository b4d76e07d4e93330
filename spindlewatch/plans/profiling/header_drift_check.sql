WITH headers AS (SELECT path, string_split(path, '/')[:-2] AS folder, pieces FROM text_lines WHERE line_no = 1)
SELECT h.path, len(h.pieces)::INT AS column_count,
       h.pieces[1:5] = ['date', 'serial_number', 'model', 'capacity_bytes', 'failure'] AS leading_ok,
       p.path AS previous_path,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN h.pieces IF NOT list_contains(p.pieces, n)])), ','), '') AS added,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN p.pieces IF NOT list_contains(h.pieces, n)])), ','), '') AS removed
FROM headers h ASOF LEFT JOIN headers p ON h.folder = p.folder AND h.path > p.path
