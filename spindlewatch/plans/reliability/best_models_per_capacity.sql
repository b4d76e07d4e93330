WITH pairs AS (
    SELECT ((capacity_bytes::HUGEINT + 500000000000) // 1000000000000)::INT AS capacity_tb, model,
           count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures
    FROM model_rows WHERE capacity_bytes > 0 GROUP BY ALL
),
qualified AS (
    SELECT *, failures / drive_days * 365 * 100 AS afr_percent,
           sum(failures) OVER size / sum(drive_days) OVER size * 36500 AS class_afr_percent
    FROM pairs
    WINDOW size AS (PARTITION BY capacity_tb)
    QUALIFY drive_days >= least(50000, sum(drive_days) OVER () / 200)
)
SELECT capacity_tb,
       (row_number() OVER (PARTITION BY capacity_tb ORDER BY afr_percent, drive_days DESC, model))::INT AS list_no,
       * EXCLUDE (capacity_tb)
FROM qualified
QUALIFY list_no <= 3
