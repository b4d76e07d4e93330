WITH days AS (
    SELECT serial_number, day, count(*) FILTER (failure = 1) > 0 AS failed,
           max(smart_194_raw) FILTER (smart_194_raw BETWEEN 1 AND 99) AS celsius
    FROM dated_drive_rows GROUP BY ALL
),
exposed AS (
    SELECT d.serial_number, d.day, d.failed, avg(e.celsius) AS exposure
    FROM days d JOIN days e ON d.serial_number = e.serial_number AND d.day - e.day BETWEEN 1 AND 7
    WHERE e.celsius IS NOT NULL GROUP BY ALL
)
SELECT (floor(exposure / 5) * 5)::INT AS band_celsius, count(*) AS drive_days,
       count(*) FILTER (failed) AS failures, failures / drive_days * 36500 AS afr_percent
FROM exposed GROUP BY 1
