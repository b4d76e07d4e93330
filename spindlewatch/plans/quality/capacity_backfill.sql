WITH days AS (
    SELECT serial_number, day, max(capacity_bytes) FILTER (capacity_bytes > 0) AS size
    FROM dated_drive_rows GROUP BY ALL
)
SELECT d.serial_number, d.day, s.size AS capacity_bytes, s.day AS source_day
FROM days d LEFT JOIN days s ON d.serial_number = s.serial_number AND s.size IS NOT NULL
WHERE d.size IS NULL
QUALIFY row_number() OVER (PARTITION BY d.serial_number, d.day ORDER BY s.day > d.day, abs(s.day - d.day)) = 1
