SELECT *, failures / drive_days * 36500 AS afr_percent,
       sum(failures) OVER band / sum(drive_days) OVER band * 36500 AS fleet_afr_percent
FROM (
    SELECT model, smart_9_raw // 4380 AS age_half_years, count(*) AS drive_days,
           count(*) FILTER (failure = 1) AS failures
    FROM model_rows WHERE smart_9_raw >= 0 GROUP BY ALL
)
WINDOW band AS (PARTITION BY age_half_years)
