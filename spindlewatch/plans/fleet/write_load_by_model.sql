WITH intervals AS (
    SELECT serial_number, day - lag(day) OVER series AS days, reading::HUGEINT - lag(reading) OVER series AS blocks
    FROM daily_readings WHERE attribute = 241
    WINDOW series AS (PARTITION BY serial_number ORDER BY day)
)
SELECT usual_model AS model, count(DISTINCT serial_number) AS drives, sum(days)::BIGINT AS covered_days,
       sum(blocks) * 512 / 1e12 AS tb_written, tb_written / covered_days * 365 AS tb_per_drive_year
FROM intervals JOIN dated_drive_models USING (serial_number)
WHERE blocks >= 0
GROUP BY 1
