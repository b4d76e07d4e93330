SELECT *, rank() OVER (ORDER BY reallocated DESC) AS fleet_rank,
       rank() OVER (PARTITION BY model ORDER BY reallocated DESC) AS model_rank
FROM (
    SELECT serial_number, usual_model AS model, max(smart_5_raw) AS reallocated
    FROM drive_rows JOIN drive_models USING (serial_number) GROUP BY 1, 2
)
WHERE reallocated IS NOT NULL
