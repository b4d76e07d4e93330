SELECT model, split_part(name, '_', 2)::INT AS attribute, count(v) AS filled_rows, count(v) / count(*) AS coverage,
       count(DISTINCT v) > 1 AS varies
FROM (SELECT model, COLUMNS('^smart_\d+_raw$') FROM model_rows)
UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS('^smart_')))
GROUP BY model, name
HAVING count(v) > 0
