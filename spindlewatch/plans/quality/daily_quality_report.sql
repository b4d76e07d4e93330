SELECT written AS date, written IN (SELECT date FROM dated_rows) AS date_ok, row_count, drives,
       row_count - no_serial - drives AS repeated_rows, no_serial, no_model, bad_capacity, bad_failure
FROM (
    SELECT coalesce(date, '') AS written, count(*) AS row_count,
           count(DISTINCT nullif(serial_number, '')) AS drives,
           count(*) - count(nullif(serial_number, '')) AS no_serial,
           count(*) - count(nullif(model, '')) AS no_model,
           count(*) - count(*) FILTER (capacity_bytes > 0) AS bad_capacity,
           count(*) - count(*) FILTER (failure IN (0, 1)) AS bad_failure
    FROM drive_snapshots GROUP BY 1
)
