SELECT coalesce(name, 'Other') AS manufacturer, count(*) AS drive_days, sum(failure)::BIGINT AS failures,
       round(failures / drive_days * 365 * 100, 4) AS afr_percent
FROM model_rows LEFT JOIN manufacturers ON starts_with(upper(model), prefix)
GROUP BY 1
