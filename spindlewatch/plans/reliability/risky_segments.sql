WITH traits AS (
    SELECT coalesce(nullif(model, ''), 'unknown') AS m, coalesce(nullif(datacenter, ''), 'unknown') AS d,
           coalesce(floor(smart_9_raw / 8760)::BIGINT::VARCHAR, 'unknown') AS a,
           coalesce(is_legacy_format::VARCHAR, 'unknown') AS l, failure
    FROM drive_snapshots
),
segments AS (
    SELECT m, d, a, l, count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures,
           (SELECT count(*) FROM traits) AS all_days,
           (SELECT count(*) FROM traits WHERE failure = 1) AS all_failures
    FROM traits GROUP BY CUBE (m, d, a, l) HAVING grouping(m, d, a, l) < 15
)
SELECT coalesce(m, '') AS model, coalesce(d, '') AS datacenter, coalesce(a, '') AS age_years,
       coalesce(l, '') AS legacy, drive_days, failures, failures / drive_days * 36500 AS afr_percent,
       (failures / drive_days) / (all_failures / all_days) AS lift
FROM segments
WHERE failures >= 3 AND failures::HUGEINT * all_days >= 2::HUGEINT * all_failures * drive_days
