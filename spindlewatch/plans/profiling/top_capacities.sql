SELECT (row_number() OVER (ORDER BY drive_days DESC, coalesce(capacity_bytes::VARCHAR, '') DESC))::INT AS list_no, *
FROM (SELECT capacity_bytes, count(*) AS drive_days FROM drive_snapshots GROUP BY 1)
QUALIFY list_no <= 20
