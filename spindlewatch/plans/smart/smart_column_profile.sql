WITH cells AS (
    SELECT * FROM (SELECT true AS is_row, COLUMNS('^smart_') FROM drive_snapshots)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('^smart_')))
)
SELECT column_name, count(v) AS filled_rows, count(is_row) - count(v) AS null_rows,
       count(*) FILTER (v = 0) AS zero_rows,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS stddev_value
FROM (SELECT column_name FROM (DESCRIBE drive_snapshots) WHERE starts_with(column_name, 'smart_'))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
