SELECT date, model, coalesce(name, 'Other') AS manufacturer,
       CASE WHEN capacity_bytes > 0 THEN capacity_bytes END AS capacity_bytes, failure
FROM model_rows LEFT JOIN manufacturers ON starts_with(upper(model), prefix)
