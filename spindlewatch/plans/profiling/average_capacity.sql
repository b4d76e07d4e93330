SELECT count(*) AS row_count, coalesce(sum(capacity_bytes), 0)::DECIMAL(38, 0) AS total_bytes,
       total_bytes::DOUBLE / nullif(row_count, 0) / 1e12 AS average_capacity_tb,
       count(*) FILTER (capacity_bytes > 0) AS valid_rows,
       avg(capacity_bytes) FILTER (capacity_bytes > 0) / 1e12 AS valid_average_tb
FROM drive_snapshots
