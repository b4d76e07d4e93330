WITH deliveries AS (
    SELECT serial_number, delivered_at, count(*) FILTER (failure = 1) > 0 AS lost FROM drive_rows GROUP BY ALL
)
SELECT serial_number, delivered_at AS silent_since, lead(delivered_at) OVER series AS resumed_at,
       bool_or(lost) OVER series AS had_failed
FROM deliveries
WINDOW series AS (PARTITION BY serial_number ORDER BY delivered_at)
QUALIFY coalesce(resumed_at, max(delivered_at) OVER ()) > delivered_at + INTERVAL 72 HOUR
