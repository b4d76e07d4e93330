WITH places AS (
    SELECT serial_number, day, vault_id, pod_id, pod_slot_num
    FROM dated_drive_rows
    WHERE vault_id IS NOT NULL AND pod_id IS NOT NULL AND pod_slot_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number, day ORDER BY vault_id DESC, pod_id DESC, pod_slot_num DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY day)
              - row_number() OVER (PARTITION BY serial_number, vault_id, pod_id, pod_slot_num ORDER BY day) AS run
    FROM places
)
SELECT serial_number, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY serial_number ORDER BY min(day)) AS valid_to,
       vault_id, pod_id, pod_slot_num, count(*) AS days_seen
FROM runs GROUP BY serial_number, vault_id, pod_id, pod_slot_num, run
