WITH models AS (
    SELECT model, count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures FROM model_rows GROUP BY ALL
),
classified AS (
    SELECT model, rule_no, coalesce(family, 'Other') AS family, drive_days, failures
    FROM models LEFT JOIN prefix_rules ON prefix <> '' AND starts_with(upper(model), upper(prefix))
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY rule_no) = 1
)
SELECT *, failures / drive_days * 36500 AS afr_percent,
       sum(failures) OVER kin / sum(drive_days) OVER kin * 36500 AS family_afr_percent
FROM classified
WINDOW kin AS (PARTITION BY family)
