SELECT first_path, generate_subscripts(pieces, 1)::INT AS column_no, unnest(pieces) AS column_name, files
FROM (SELECT pieces, min(path) AS first_path, count(*) AS files FROM text_lines WHERE line_no = 1 GROUP BY pieces)
