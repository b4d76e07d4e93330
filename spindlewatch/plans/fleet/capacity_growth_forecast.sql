WITH points AS (
    SELECT datacenter, day - max(day) OVER () AS x, sum(size) / 1e12 AS y
    FROM (
        SELECT datacenter, day, serial_number, max(capacity_bytes) AS size
        FROM dated_drive_rows WHERE datacenter <> '' AND capacity_bytes > 0 GROUP BY ALL
    )
    GROUP BY datacenter, day
)
SELECT datacenter, count(*) AS days_observed,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS fitted_tb,
       fitted_tb + 90 * regr_slope(y, x) AS forecast_tb
FROM points GROUP BY datacenter
