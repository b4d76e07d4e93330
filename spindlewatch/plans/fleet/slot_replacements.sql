WITH seen AS (
    SELECT serial_number, day, vault_id, pod_id, pod_slot_num, count(*) FILTER (failure = 1) > 0 AS lost
    FROM dated_drive_rows
    WHERE vault_id IS NOT NULL AND pod_id IS NOT NULL AND pod_slot_num IS NOT NULL
    GROUP BY ALL
)
SELECT f.serial_number, f.day AS failed_on, f.vault_id, f.pod_id, f.pod_slot_num,
       first(n.serial_number ORDER BY n.day, n.serial_number) AS replacement_serial,
       min(n.day) AS replaced_on, (min(n.day) - f.day)::INT AS days_to_replace
FROM seen f
LEFT JOIN seen n
    ON f.vault_id = n.vault_id AND f.pod_id = n.pod_id AND f.pod_slot_num = n.pod_slot_num
    AND n.day > f.day AND n.serial_number <> f.serial_number
WHERE f.lost
GROUP BY 1, 2, 3, 4, 5
