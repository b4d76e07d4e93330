WITH expected AS (
    SELECT coalesce(datacenter, 'unknown') AS datacenter, model, count(DISTINCT serial_number) AS live_drives,
           live_drives * any_value(rate) * 90 AS expected_failures
    FROM dated_model_rows
    JOIN (SELECT model, count(*) FILTER (failure = 1) / count(*) AS rate FROM dated_model_rows GROUP BY 1) USING (model)
    WHERE day = (SELECT max(day) FROM dated_model_rows) AND serial_number <> '' AND failure = 0
    GROUP BY 1, 2
),
cumulative AS (
    SELECT *, sum(exp(k * ln(greatest(expected_failures, 1e-300)) - expected_failures - lgamma(k + 1)))
              OVER (PARTITION BY datacenter, model ORDER BY k) AS chance
    FROM (SELECT *, unnest(range(0, (2 * expected_failures + 20)::BIGINT)) AS k FROM expected)
)
SELECT datacenter, model, live_drives, expected_failures, min(k) AS spares
FROM cumulative WHERE chance >= 0.95 GROUP BY ALL
