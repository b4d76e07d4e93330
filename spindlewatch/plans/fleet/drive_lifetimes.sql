SELECT serial_number, usual_model AS model, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS days_seen, min(day) FILTER (failure = 1) AS failed_on,
       max(smart_9_raw) AS power_on_hours,
       CASE WHEN failed_on IS NOT NULL THEN 'failed'
            WHEN max(day) = (SELECT max(day) FROM dated_drive_rows) THEN 'active'
            ELSE 'removed' END AS status
FROM dated_drive_rows JOIN dated_drive_models USING (serial_number)
GROUP BY 1, 2
