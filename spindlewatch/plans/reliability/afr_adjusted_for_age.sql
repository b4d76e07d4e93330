WITH aged AS (
    SELECT model, (failure IS NOT DISTINCT FROM 1)::INT AS lost,
           avg(lost) OVER (PARTITION BY smart_9_raw // 4380) AS rate_at_age, avg(lost) OVER () AS fleet_rate
    FROM model_rows WHERE smart_9_raw >= 0
)
SELECT model, count(*) AS drive_days, sum(lost)::BIGINT AS failures, sum(rate_at_age) AS expected_failures,
       failures / drive_days * 36500 AS afr_percent,
       failures / nullif(expected_failures, 0) * max(fleet_rate) * 36500 AS adjusted_afr_percent
FROM aged
GROUP BY model
