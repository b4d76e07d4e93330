WITH kept AS (
    SELECT manufacturer, model, capacity_bytes, failure
    FROM (
        SELECT r.*, coalesce(m.name, 'Other') AS manufacturer
        FROM positional_rows r LEFT JOIN manufacturers m ON starts_with(upper(model), m.prefix)
    )
    WHERE in_day_file AND model IS NOT NULL
),
models AS (
    SELECT manufacturer, model, count(*) AS drive_days, sum(failure)::BIGINT AS failures,
           avg(capacity_bytes) FILTER (capacity_bytes > 0) AS avg_capacity_bytes,
           round(failures / drive_days * 365 * 100, 4) AS afr_percent
    FROM kept GROUP BY manufacturer, model
    HAVING count(*) >= least(50000, (SELECT count(*) / 200 FROM kept))
),
makers AS (
    SELECT manufacturer, count(*) AS mfr_drive_days, sum(failure)::BIGINT AS mfr_failures,
           round(mfr_failures / mfr_drive_days * 365 * 100, 4) AS mfr_afr_percent
    FROM kept GROUP BY manufacturer
)
SELECT models.*, (rank() OVER (ORDER BY afr_percent DESC NULLS LAST))::INT AS afr_rank,
       makers.* EXCLUDE (manufacturer),
       round(drive_days / mfr_drive_days, 4) AS share_of_mfr_fleet,
       round(afr_percent - mfr_afr_percent, 4) AS afr_vs_mfr_avg
FROM models JOIN makers USING (manufacturer)
