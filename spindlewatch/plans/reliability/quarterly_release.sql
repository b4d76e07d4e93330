WITH final_days AS (
    SELECT serial_number, try_cast(date AS DATE) AS day, failure,
           upper(trim(regexp_replace(model, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS name
    FROM revised_rows
    WHERE strftime(try_cast(date AS DATE), '%Y-%m-%d') = date AND length(date) = 10 AND date > '0001'
    QUALIFY day <= coalesce(min(day) FILTER (failure = 1) OVER (PARTITION BY serial_number), day)
), names AS (
    SELECT serial_number, coalesce(first(name ORDER BY votes DESC, name) FILTER (name <> ''), 'unknown') AS model
    FROM (SELECT serial_number, name, count(*) AS votes FROM final_days GROUP BY ALL)
    GROUP BY serial_number
)
SELECT *, failures / drive_days * 365 * 100 AS afr_percent,
       sum(failures) OVER so_far / sum(drive_days) OVER so_far * 365 * 100 AS lifetime_afr_percent
FROM (
    SELECT model, year(day) || '_Q' || quarter(day) AS quarter, count(DISTINCT serial_number) AS drives,
           count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures
    FROM final_days JOIN names USING (serial_number)
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY model ORDER BY quarter)
