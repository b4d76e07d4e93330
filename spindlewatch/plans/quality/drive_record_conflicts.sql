SELECT serial_number, 'several_models' AS issue, count(DISTINCT model) AS amount
FROM dated_drive_rows WHERE model <> '' GROUP BY 1 HAVING amount > 1
UNION ALL
SELECT serial_number, 'several_capacities', count(DISTINCT capacity_bytes) AS amount
FROM dated_drive_rows WHERE capacity_bytes > 0 GROUP BY 1 HAVING amount > 1
UNION ALL
SELECT serial_number, 'two_vaults', count(*)
FROM (SELECT serial_number FROM dated_drive_rows GROUP BY serial_number, day HAVING count(DISTINCT vault_id) > 1)
GROUP BY 1
UNION ALL
SELECT serial_number, 'failed_again', count(DISTINCT day) AS amount
FROM dated_drive_rows WHERE failure = 1 GROUP BY 1 HAVING amount > 1
UNION ALL
SELECT serial_number, 'seen_after_failure', count(DISTINCT day)
FROM dated_drive_rows JOIN first_failures USING (serial_number) WHERE day > failed_on GROUP BY 1
