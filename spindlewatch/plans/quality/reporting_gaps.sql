WITH pairs AS (
    SELECT serial_number, day AS last_seen, lead(day) OVER (PARTITION BY serial_number ORDER BY day) AS next_seen
    FROM (SELECT DISTINCT serial_number, day FROM dated_drive_rows)
)
SELECT serial_number, last_seen, next_seen, count(*)::INT AS missed_days
FROM pairs JOIN (SELECT DISTINCT day FROM dated_drive_rows) ON last_seen < day AND day < next_seen
GROUP BY ALL
