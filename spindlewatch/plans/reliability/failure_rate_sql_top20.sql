SELECT *, round(failures / drive_days * 365 * 100, 4) AS afr_percent
FROM (SELECT model, count(*) AS drive_days, sum(failure)::BIGINT AS failures FROM model_rows GROUP BY ALL)
QUALIFY drive_days >= least(50000, sum(drive_days) OVER () / 200)
ORDER BY afr_percent DESC NULLS LAST, model
LIMIT 20
