WITH lost AS (
    SELECT vault_id, day, serial_number, pod_id, model FROM dated_drive_rows WHERE failure = 1 AND vault_id IS NOT NULL
),
starts AS (
    SELECT DISTINCT vault_id, day AS first_day FROM lost a
    WHERE NOT EXISTS (SELECT 1 FROM lost b WHERE a.vault_id = b.vault_id AND a.day - b.day BETWEEN 1 AND 3)
)
SELECT lost.vault_id, first_day, max(day) AS last_day, count(DISTINCT serial_number) AS drives,
       count(DISTINCT pod_id) AS pods, count(DISTINCT nullif(model, '')) AS models
FROM lost ASOF JOIN starts ON lost.vault_id = starts.vault_id AND day >= first_day
GROUP BY 1, 2
HAVING drives >= 2
