WITH drives AS (
    SELECT serial_number, usual_model AS model, count(*) FILTER (failure = 1) > 0 AS lost,
           min(smart_9_raw // 24) FILTER (smart_9_raw >= 0) AS entry,
           max(smart_9_raw // 24) FILTER (smart_9_raw >= 0) AS exit
    FROM drive_rows JOIN drive_models USING (serial_number) GROUP BY 1, 2
),
steps AS (
    SELECT model, age_days, count(*) AS at_risk, count(*) FILTER (lost AND exit = age_days) AS failed
    FROM (SELECT DISTINCT model, exit AS age_days FROM drives WHERE lost) JOIN drives USING (model)
    WHERE age_days BETWEEN entry AND exit
    GROUP BY 1, 2
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY model ORDER BY age_days) AS survival FROM steps
