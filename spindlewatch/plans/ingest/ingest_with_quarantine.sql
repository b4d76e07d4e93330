WITH named AS (
    SELECT path, l.line_no, len(l.fields) = len(h.fields) AS complete,
           [coalesce(l.fields[list_position(h.fields, name)], '')
            FOR name IN ['date', 'serial_number', 'model', 'capacity_bytes', 'failure', 'smart_9_raw']] AS v
    FROM text_lines l JOIN text_lines h USING (path)
    WHERE h.line_no = 1 AND l.line_no > 1 AND l.text <> ''
),
judged AS (
    SELECT *, try_cast(regexp_extract(v[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           CASE WHEN NOT complete THEN 'field_count' WHEN day IS NULL OR v[1] < '0001' THEN 'bad_date'
                WHEN v[2] = '' THEN 'no_serial' WHEN v[3] = '' THEN 'no_model'
                WHEN v[5] NOT IN ('0', '1') THEN 'bad_failure' ELSE 'loaded' END AS status
    FROM named
)
SELECT path, line_no, status, day, v[2] AS serial_number, v[3] AS model,
       nullif(try_cast(regexp_extract(v[4], '^\+?\d+$') AS BIGINT), 0) AS capacity_bytes,
       try_cast(v[5] AS INT) AS failure, try_cast(regexp_extract(v[6], '^[+-]?\d+$') AS BIGINT) AS smart_9_raw
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT path, line_no, status FROM judged WHERE status <> 'loaded'
