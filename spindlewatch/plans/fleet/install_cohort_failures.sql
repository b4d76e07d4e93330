WITH aged AS (
    SELECT serial_number, day, failure, smart_9_raw, min(day) OVER (PARTITION BY serial_number) AS installed
    FROM dated_drive_rows
),
new_drives AS (
    SELECT serial_number, installed, count(*) FILTER (failure = 1 AND day - installed <= 30) > 0 AS lost,
           NOT lost AND max(day - installed) >= 30 AS lasted
    FROM aged GROUP BY 1, 2
    HAVING min(smart_9_raw) FILTER (day = installed AND smart_9_raw >= 0) < 720
)
SELECT usual_model AS model, strftime(installed, '%Y-%m') AS install_month, count(*) AS drives,
       count(*) FILTER (lost) AS failed_in_30d, count(*) FILTER (lasted) AS survived_30d,
       drives - failed_in_30d - survived_30d AS undecided,
       failed_in_30d / nullif(failed_in_30d + survived_30d, 0) AS early_failure_share
FROM new_drives JOIN dated_drive_models USING (serial_number)
GROUP BY 1, 2
