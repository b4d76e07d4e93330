SELECT serial_number, attribute, day, reading, reading - lag(reading) OVER series AS increase
FROM daily_readings
WHERE attribute IN (5, 187, 197, 198)
WINDOW series AS (PARTITION BY serial_number, attribute ORDER BY day)
QUALIFY increase >= 10 AND day - lag(day) OVER series <= 7
