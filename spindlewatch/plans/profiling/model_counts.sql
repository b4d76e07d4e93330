SELECT coalesce(model, '') AS model, count(*) AS drive_days FROM drive_snapshots GROUP BY 1
