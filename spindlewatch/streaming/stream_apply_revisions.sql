SELECT serial_number, date, revision_id, op = 'delete' AS deleted,
       CASE WHEN op = 'upsert' THEN model END AS model,
       CASE WHEN op = 'upsert' THEN capacity_bytes END AS capacity_bytes,
       CASE WHEN op = 'upsert' THEN failure END AS failure, revisions
FROM latest_revisions
