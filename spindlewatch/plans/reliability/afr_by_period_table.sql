SELECT period_name, count(day) AS drive_days, count(DISTINCT nullif(serial_number, '')) AS drives,
       count(*) FILTER (failure = 1) AS failures, failures / nullif(drive_days, 0) * 36500 AS afr_percent
FROM report_periods
LEFT JOIN dated_rows
    ON day >= coalesce(first_date, DATE '0001-01-01') AND day <= coalesce(last_date, DATE '9999-12-31')
GROUP BY period_name
