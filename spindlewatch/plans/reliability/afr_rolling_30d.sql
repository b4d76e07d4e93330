WITH daily AS (
    SELECT model, day, count(*) AS n, count(*) FILTER (failure = 1) AS f FROM dated_model_rows GROUP BY ALL
)
SELECT d.model, d.day,
       (sum(e.n) FILTER (d.day - e.day < 30))::BIGINT AS drive_days_30d,
       (sum(e.f) FILTER (d.day - e.day < 30))::BIGINT AS failures_30d,
       failures_30d / drive_days_30d * 36500 AS afr_30d, sum(e.f) / sum(e.n) * 36500 AS afr_to_date
FROM daily d JOIN daily e ON d.model = e.model AND e.day <= d.day
GROUP BY 1, 2
