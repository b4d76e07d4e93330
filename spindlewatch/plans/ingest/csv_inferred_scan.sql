WITH names AS (
    SELECT DISTINCT path, name, list_position(fields, name) AS place
    FROM (SELECT path, fields, unnest(fields) AS name FROM text_lines WHERE line_no = 1 AND text <> '')
),
data AS (SELECT path, fields FROM text_lines WHERE line_no > 1 AND text <> ''),
cells AS (
    SELECT * FROM (SELECT path, generate_subscripts(fields, 1) AS place, unnest(fields) AS v FROM data) WHERE v <> ''
)
SELECT name AS column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(try_cast(regexp_extract(v, '^[+-]?\d+$') AS INT)) = count(v) THEN 'int'
            WHEN count(try_cast(regexp_extract(v, '^[+-]?\d+$') AS BIGINT)) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN count(try_cast(regexp_extract(v, '^\d{4}-\d\d-\d\d$') AS DATE)) = count(v) THEN 'date'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(v) AS filled_rows, (SELECT count(*) FROM data) AS total_rows
FROM names LEFT JOIN cells USING (path, place)
GROUP BY name
