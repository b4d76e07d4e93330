WITH days AS (
    SELECT serial_number, day, greatest(max(capacity_bytes), 0) AS size, count(*) FILTER (failure = 1) > 0 AS lost
    FROM dated_drive_rows GROUP BY ALL
),
spans AS (SELECT serial_number, min(day) AS came, max(day) AS went, bool_or(lost) AS ever_lost FROM days GROUP BY ALL)
SELECT day, count(*) AS drives, sum(size) / 1e12 AS capacity_tb, count(*) FILTER (day = came) AS added,
       count(*) FILTER (lost) AS failed,
       count(*) FILTER (day = went AND NOT ever_lost AND day < (SELECT max(day) FROM days)) AS removed
FROM days JOIN spans USING (serial_number)
GROUP BY day
