SELECT vault_id, day + ahead::INT AS last_day, count(DISTINCT serial_number) AS failed_drives
FROM (SELECT vault_id, day, serial_number, unnest(range(7)) AS ahead FROM dated_drive_rows WHERE failure = 1)
WHERE vault_id IS NOT NULL
GROUP BY 1, 2
HAVING failed_drives >= 3
