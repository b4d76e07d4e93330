SELECT serial_number, day AS last_day, model, vault_id, smart_9_raw AS power_on_hours,
       serial_number IN (SELECT serial_number FROM first_failures) AS ever_failed
FROM dated_drive_rows
QUALIFY row_number() OVER (
    PARTITION BY serial_number
    ORDER BY day DESC, delivered_at DESC, model DESC NULLS LAST, vault_id DESC NULLS LAST, smart_9_raw DESC NULLS LAST
) = 1
