SELECT coalesce(datacenter, 'unknown') AS datacenter, day - (isodow(day) - 1)::INT AS week_start,
       count(*) FILTER (lag <= 7) AS drive_days, count(*) FILTER (lag <= 7 AND failure = 1) AS failures,
       failures / nullif(drive_days, 0) * 36500 AS afr_percent, count(*) FILTER (lag > 7) AS too_late_rows
FROM (SELECT datacenter, day, failure, delivered_at::DATE - day AS lag FROM dated_rows)
GROUP BY 1, 2
