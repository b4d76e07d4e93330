SELECT coalesce(datacenter, 'unknown') AS datacenter, strftime(day, '%Y-%m') AS month, count(*) AS row_count,
       count(*) FILTER (lag > 1) AS late_rows, count(*) FILTER (lag > 1 AND failure = 1) AS late_failures,
       list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag_days, max(lag) AS max_lag_days
FROM (SELECT datacenter, day, failure, (delivered_at::DATE - day)::INT AS lag FROM dated_rows)
GROUP BY 1, 2
