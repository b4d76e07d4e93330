WITH seen AS (SELECT DISTINCT vault_id, day FROM dated_rows WHERE vault_id IS NOT NULL),
pauses AS (
    SELECT vault_id, lag(day) OVER (PARTITION BY vault_id ORDER BY day) AS last_seen, day AS next_seen FROM seen
)
SELECT vault_id, last_seen, next_seen, count(*)::INT AS missed_days
FROM pauses JOIN (SELECT DISTINCT day FROM seen) ON day > last_seen AND day < next_seen
GROUP BY ALL
