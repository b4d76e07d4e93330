WITH used AS (
    SELECT serial_number, model, failure, day < '2026-01-01' AS early
    FROM dated_drive_rows
    WHERE day BETWEEN '2025-07-01' AND '2025-09-30' OR day BETWEEN '2026-01-01' AND '2026-03-31'
),
models AS (
    SELECT serial_number, model FROM used WHERE model <> '' GROUP BY serial_number, model
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY count(*) DESC, model) = 1
),
drives AS (
    SELECT serial_number, bool_or(early) AS in_first, bool_or(NOT early) AS in_second,
           count(*) FILTER (early AND failure = 1) > 0 AS lost
    FROM used GROUP BY ALL
)
SELECT coalesce(model, 'unknown') AS model, count(*) FILTER (in_first AND in_second) AS kept,
       count(*) FILTER (NOT in_second AND lost) AS gone_failed,
       count(*) FILTER (NOT in_second AND NOT lost) AS gone_other, count(*) FILTER (NOT in_first) AS arrived
FROM drives LEFT JOIN models USING (serial_number)
GROUP BY 1
