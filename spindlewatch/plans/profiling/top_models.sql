SELECT *, (row_number() OVER (ORDER BY drive_days DESC, model DESC))::INT AS list_no
FROM (SELECT coalesce(model, '') AS model, count(*) AS drive_days FROM drive_snapshots GROUP BY 1)
QUALIFY list_no <= 20
