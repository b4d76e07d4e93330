WITH models AS (
    SELECT model, count(*) AS drive_days, sum(failure)::BIGINT AS failures,
           round(failures / drive_days * 365 * 100, 4) AS afr_percent, max(delivered_at) AS last_delivery
    FROM model_rows GROUP BY model
)
SELECT * EXCLUDE (last_delivery), (rank() OVER (ORDER BY afr_percent DESC NULLS LAST))::INT AS afr_rank, last_delivery
FROM models
WHERE drive_days >= least(50000, (SELECT count(*) / 200 FROM model_rows))
