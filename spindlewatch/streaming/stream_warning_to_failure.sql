WITH warnings AS (
    SELECT serial_number, day FROM daily_readings WHERE attribute IN (5, 187, 188, 197, 198) AND reading > 0
)
SELECT f.serial_number, f.day AS failed_on, count(DISTINCT w.day) AS warning_days,
       (f.day - min(w.day))::INT AS lead_days
FROM dated_drive_rows f
LEFT JOIN warnings w ON f.serial_number = w.serial_number AND f.day - w.day BETWEEN 1 AND 14
WHERE f.failure = 1
GROUP BY 1, 2
