SELECT *, median(temperature) OVER vault_day AS vault_median, count(*) OVER vault_day AS vault_drives
FROM (
    SELECT vault_id, day, serial_number, max(smart_194_raw) AS temperature
    FROM dated_drive_rows WHERE vault_id IS NOT NULL AND smart_194_raw BETWEEN 1 AND 99 GROUP BY ALL
)
WINDOW vault_day AS (PARTITION BY vault_id, day)
QUALIFY vault_drives >= 5 AND temperature >= vault_median + 10
