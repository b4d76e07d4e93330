WITH daily AS (
    SELECT model, day, count(*) AS n, count(*) FILTER (failure = 1) AS f FROM dated_model_rows GROUP BY ALL
),
splits AS (
    SELECT d.model, d.day, sum(e.f) / sum(e.n) AS r,
           sum(e.n) FILTER (e.day < d.day) AS n1, sum(e.f) FILTER (e.day < d.day) AS f1,
           sum(e.n) FILTER (e.day >= d.day) AS n2, sum(e.f) FILTER (e.day >= d.day) AS f2
    FROM daily d JOIN daily e USING (model) GROUP BY 1, 2 HAVING n1 > 0 AND r > 0
),
best AS (
    SELECT model, day AS change_day,
           2 * (CASE WHEN f1 > 0 THEN f1 * ln(f1 / (n1 * r)) ELSE 0 END
                + CASE WHEN f2 > 0 THEN f2 * ln(f2 / (n2 * r)) ELSE 0 END) AS score,
           f1 / n1 * 36500 AS afr_before, f2 / n2 * 36500 AS afr_after
    FROM splits
    QUALIFY score >= max(score) OVER (PARTITION BY model) - 1e-9
)
SELECT * FROM best QUALIFY change_day = min(change_day) OVER (PARTITION BY model)
