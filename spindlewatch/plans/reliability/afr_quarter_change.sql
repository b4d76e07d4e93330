WITH sides AS (
    SELECT model, day >= '2026-01-01' AS later, count(*) AS n, count(*) FILTER (failure = 1) / n * 365 * 100 AS afr
    FROM dated_model_rows
    WHERE day BETWEEN '2025-07-01' AND '2025-09-30' OR day BETWEEN '2026-01-01' AND '2026-03-31'
    GROUP BY 1, 2
),
ranks AS (
    SELECT model, later, (rank() OVER (PARTITION BY later ORDER BY afr DESC))::INT AS place
    FROM (SELECT * FROM sides QUALIFY n >= least(50000, sum(n) OVER (PARTITION BY later) / 200))
)
SELECT model,
       coalesce(max(n) FILTER (NOT later), 0) AS drive_days_before,
       coalesce(max(n) FILTER (later), 0) AS drive_days_after,
       max(afr) FILTER (NOT later) AS afr_before, max(afr) FILTER (later) AS afr_after,
       afr_after - afr_before AS afr_change,
       max(place) FILTER (NOT later) AS rank_before, max(place) FILTER (later) AS rank_after
FROM sides LEFT JOIN ranks USING (model, later)
GROUP BY model
