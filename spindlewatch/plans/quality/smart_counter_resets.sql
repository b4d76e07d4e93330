SELECT serial_number, attribute, day, reading, lag(day) OVER series AS previous_day,
       lag(reading) OVER series AS previous_reading
FROM daily_readings
WHERE attribute IN (9, 12, 241, 242)
WINDOW series AS (PARTITION BY serial_number, attribute ORDER BY day)
QUALIFY reading < previous_reading
