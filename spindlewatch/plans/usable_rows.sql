-- Row sets that the checking SQL of the queries shares (DuckDB dialect).
WITH
-- Model-name prefixes and the manufacturers that use them.
manufacturers (prefix, name) AS (
    VALUES ('ST', 'Seagate'), ('WDC', 'WDC'), ('HGST', 'HGST'), ('TOSHIBA', 'Toshiba'), ('SAMSUNG', 'Samsung'),
           ('HITACHI', 'Hitachi'), ('MICRON', 'Micron'), ('CT', 'Crucial'), ('DELLBOSS', 'Dell')
),
dated_rows AS NOT MATERIALIZED (
    SELECT *, try_cast(date AS DATE) AS day
    FROM drive_snapshots
    WHERE strftime(try_cast(date AS DATE), '%Y-%m-%d') = date AND length(date) = 10 AND date > '0001'
),
model_rows AS NOT MATERIALIZED (SELECT * FROM drive_snapshots WHERE model <> ''),
dated_model_rows AS NOT MATERIALIZED (SELECT * FROM dated_rows WHERE model <> ''),
drive_rows AS NOT MATERIALIZED (SELECT * FROM drive_snapshots WHERE serial_number <> ''),
dated_drive_rows AS NOT MATERIALIZED (SELECT * FROM dated_rows WHERE serial_number <> ''),
drive_models AS (
    SELECT serial_number,
           coalesce(first(model ORDER BY votes DESC, model) FILTER (model <> ''), 'unknown') AS usual_model
    FROM (SELECT serial_number, model, count(*) AS votes FROM drive_rows GROUP BY ALL)
    GROUP BY serial_number
),
dated_drive_models AS (
    SELECT serial_number,
           coalesce(first(model ORDER BY votes DESC, model) FILTER (model <> ''), 'unknown') AS usual_model
    FROM (SELECT serial_number, model, count(*) AS votes FROM dated_drive_rows GROUP BY ALL)
    GROUP BY serial_number
),
daily_readings AS (
    SELECT serial_number, day, split_part(name, '_', 2)::INT AS attribute, max(reading) AS reading
    FROM (SELECT serial_number, day, COLUMNS('^smart_(5|9|12|187|188|197|198|241|242)_raw$') FROM dated_drive_rows)
    UNPIVOT (reading FOR name IN (COLUMNS('^smart_')))
    GROUP BY ALL
),
first_failures AS (
    SELECT serial_number, min(day) AS failed_on FROM dated_drive_rows WHERE failure = 1 GROUP BY ALL
),
base_rows AS (
    SELECT serial_number, date, model, capacity_bytes, failure, delivered_at
    FROM drive_rows
    WHERE date <> ''
    QUALIFY row_number() OVER (
        PARTITION BY serial_number, date
        ORDER BY delivered_at DESC, failure DESC NULLS LAST, capacity_bytes DESC NULLS LAST, model DESC NULLS LAST
    ) = 1
),
usable_revisions AS (
    SELECT DISTINCT * FROM snapshot_revisions
    WHERE op IN ('upsert', 'delete') AND serial_number <> '' AND date <> ''
),
latest_revisions AS (
    SELECT *, count(*) OVER (PARTITION BY serial_number, date) AS revisions
    FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY serial_number, date ORDER BY revised_at DESC, revision_id DESC) = 1
),
applied_revisions AS (
    SELECT r.* FROM latest_revisions r LEFT JOIN base_rows b USING (serial_number, date)
    WHERE b.delivered_at IS NULL OR b.delivered_at <= r.revised_at
),
revised_rows AS (
    SELECT serial_number, date, model, capacity_bytes, failure, revision_id
    FROM applied_revisions WHERE op = 'upsert'
    UNION ALL
    SELECT serial_number, date, model, capacity_bytes, failure, NULL
    FROM base_rows ANTI JOIN applied_revisions USING (serial_number, date)
),
text_lines AS NOT MATERIALIZED (
    SELECT path, line_no, modified_at,
           regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END, '\r$', '') AS text,
           string_split(text, ',') AS pieces,
           [
               CASE WHEN field LIKE '"%'
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                    ELSE field END
               FOR field IN regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
           ] AS fields
    FROM snapshot_lines
    WHERE path LIKE '%.csv'
),
day_file_lines AS NOT MATERIALIZED (SELECT * FROM text_lines WHERE len(string_split(path, '/')) = 3),
positional_rows AS NOT MATERIALIZED (
    SELECT path, len(string_split(path, '/')) = 3 AS in_day_file,
           nullif(fields[1], '') AS date, nullif(fields[2], '') AS serial_number, nullif(fields[3], '') AS model,
           try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS capacity_bytes,
           try_cast(regexp_extract(fields[5], '^[+-]?\d+$') AS INT) AS failure
    FROM text_lines
    WHERE line_no > 1 AND text <> ''
)
