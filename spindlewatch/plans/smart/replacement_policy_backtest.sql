WITH lives AS (
    SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY day DESC) - 1 AS later_days
    FROM (SELECT DISTINCT serial_number, day FROM dated_drive_rows) LEFT JOIN first_failures USING (serial_number)
    WHERE day <= coalesce(failed_on, day)
), warnings AS (
    SELECT * FROM daily_readings JOIN lives USING (serial_number, day)
    WHERE attribute IN (5, 187, 188, 197, 198) AND reading > 0 AND day IS DISTINCT FROM failed_on
), pulls AS (
    SELECT attribute, threshold, serial_number, failed_on, max(later_days) AS lost
    FROM (SELECT DISTINCT attribute, reading AS threshold FROM warnings) JOIN warnings USING (attribute)
    WHERE reading >= threshold
    GROUP BY ALL
)
SELECT attribute, threshold, count(*) AS pulled_drives, count(failed_on) AS failures_avoided,
       sum(lost)::BIGINT AS drive_days_lost,
       ((SELECT count(*) FROM first_failures) - count(failed_on))
           / ((SELECT count(*) FROM lives) - sum(lost)) * 36500 AS remaining_afr_percent
FROM pulls
GROUP BY attribute, threshold
