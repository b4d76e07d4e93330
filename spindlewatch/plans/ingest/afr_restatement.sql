WITH states AS (
    SELECT model, failure, false AS revised FROM base_rows
    UNION ALL
    SELECT model, failure, true FROM revised_rows
)
SELECT model,
       count(*) FILTER (NOT revised) AS drive_days_before,
       count(*) FILTER (NOT revised AND failure = 1) AS failures_before,
       failures_before / nullif(drive_days_before, 0) * 36500 AS afr_before,
       count(*) FILTER (revised) AS drive_days_after,
       count(*) FILTER (revised AND failure = 1) AS failures_after,
       failures_after / nullif(drive_days_after, 0) * 36500 AS afr_after
FROM states WHERE model <> '' GROUP BY model
