SELECT CASE WHEN date IN (SELECT date FROM dated_rows) THEN left(date, 7) ELSE 'unknown' END AS month,
       count(*) AS row_count, count(*) FILTER (failure = 1) AS failures,
       count(DISTINCT nullif(serial_number, '')) AS drives,
       count(DISTINCT delivered_at::DATE) AS delivery_days, ceil(count(*) / 4000000)::BIGINT AS files
FROM drive_snapshots
GROUP BY 1
