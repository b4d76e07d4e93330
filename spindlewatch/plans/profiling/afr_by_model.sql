WITH models AS (
    SELECT coalesce(model, '') AS model, count(*) AS drive_days, sum(coalesce(failure, 0))::BIGINT AS failures,
           failures / drive_days * 365 * 100 AS annualized_failure_rate_percent
    FROM drive_snapshots GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY annualized_failure_rate_percent DESC, model))::INT AS list_no
FROM models
WHERE drive_days >= least(100000, (SELECT count(*) / 100 FROM drive_snapshots))
