WITH counts AS (
    SELECT model, split_part(name, '_', 2)::INT AS attribute, reading,
           count(*) FILTER (day < '2026-01-01') AS early, count(*) FILTER (day >= '2026-01-01') AS late
    FROM (
        SELECT model, day, COLUMNS('^smart_\d+_raw$') FROM dated_model_rows
        WHERE day BETWEEN '2025-07-01' AND '2025-09-30' OR day BETWEEN '2026-01-01' AND '2026-03-31'
    )
    UNPIVOT (reading FOR name IN (COLUMNS('^smart_')))
    GROUP BY ALL
), gaps AS (
    SELECT model, attribute, reading, sum(early) OVER whole AS n, sum(late) OVER whole AS m,
           sum(early) OVER (whole ORDER BY reading) * m - sum(late) OVER (whole ORDER BY reading) * n AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY model, attribute)
)
SELECT model, attribute, n::BIGINT AS readings_before, m::BIGINT AS readings_after,
       CASE WHEN n * m > 0 THEN reading END AS at_reading, gap / nullif(n * m, 0) AS shift
FROM gaps
QUALIFY row_number() OVER (PARTITION BY model, attribute ORDER BY abs(gap) DESC, reading) = 1
