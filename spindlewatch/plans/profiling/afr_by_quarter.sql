SELECT CASE WHEN date BETWEEN '2025-07-01' AND '2025-09-30' THEN '2025_Q3'
            WHEN date BETWEEN '2026-01-01' AND '2026-03-31' THEN '2026_Q1'
            ELSE 'other' END AS quarter,
       count(*) AS drive_days, sum(coalesce(failure, 0))::BIGINT AS failures,
       failures / drive_days * 36500 AS annualized_failure_rate_percent
FROM drive_snapshots GROUP BY 1
