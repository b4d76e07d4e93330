SELECT serial_number, day, model, capacity_bytes, failure, delivered_at, versions
FROM base_rows
JOIN (SELECT serial_number, date, day, count(*) AS versions FROM dated_drive_rows GROUP BY ALL)
USING (serial_number, date)
