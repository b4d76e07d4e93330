WITH labelled AS (
    SELECT coalesce(name, 'Other') AS maker, model AS name, year(day) || '_Q' || quarter(day) AS period, failure
    FROM dated_model_rows LEFT JOIN manufacturers ON starts_with(upper(model), prefix)
)
SELECT ['model', 'manufacturer', 'fleet'][1 + grouping(maker) + grouping(name)] AS level,
       coalesce(maker, '') AS manufacturer, coalesce(name, '') AS model, coalesce(period, 'all') AS quarter,
       count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures,
       failures / drive_days * 36500 AS afr_percent
FROM labelled
GROUP BY ROLLUP (maker, name), ROLLUP (period)
HAVING count(*) > 0
