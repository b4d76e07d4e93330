SELECT model, normalized, first(model) OVER (alike ORDER BY drive_days DESC, model) AS canonical,
       drive_days, (sum(drive_days) OVER alike)::BIGINT AS group_drive_days
FROM (
    SELECT model, upper(trim(regexp_replace(model, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS normalized,
           count(*) AS drive_days
    FROM model_rows GROUP BY model
)
WINDOW alike AS (PARTITION BY normalized)
