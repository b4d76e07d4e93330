WITH drives AS (
    SELECT serial_number, attribute, failed_on IS NOT NULL AS lost, max(reading) > 0 AS warned
    FROM daily_readings LEFT JOIN first_failures USING (serial_number)
    WHERE attribute IN (5, 187, 188, 197, 198) AND (failed_on IS NULL OR day < failed_on)
    GROUP BY ALL
)
SELECT attribute,
       count(*) FILTER (lost AND warned) AS failed_warned, count(*) FILTER (lost AND NOT warned) AS failed_quiet,
       count(*) FILTER (NOT lost AND warned) AS healthy_warned,
       count(*) FILTER (NOT lost AND NOT warned) AS healthy_quiet,
       failed_warned / nullif(failed_warned + healthy_warned, 0) AS warning_precision,
       failed_warned / nullif(failed_warned + failed_quiet, 0) AS warning_recall
FROM (SELECT unnest([5, 187, 188, 197, 198]) AS attribute) LEFT JOIN drives USING (attribute)
GROUP BY attribute
