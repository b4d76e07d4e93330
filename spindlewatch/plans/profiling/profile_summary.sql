SELECT 'row_count' AS metric, count(*)::DOUBLE AS value FROM drive_snapshots
UNION ALL SELECT 'unique_models', count(DISTINCT coalesce(model, '')) FROM drive_snapshots
UNION ALL SELECT 'failure_count', count(*) FROM drive_snapshots WHERE failure = 1
UNION ALL SELECT 'average_capacity_tb', avg(coalesce(capacity_bytes, 0)) / 1e12 FROM drive_snapshots
