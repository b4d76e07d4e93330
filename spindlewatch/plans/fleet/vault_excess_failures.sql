SELECT vault_id, count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures, sum(rate) AS expected_failures,
       failures / nullif(expected_failures, 0) AS excess_ratio,
       (failures - expected_failures) / sqrt(nullif(expected_failures, 0)) AS z_score
FROM model_rows
JOIN (SELECT model, count(*) FILTER (failure = 1) / count(*) AS rate FROM model_rows GROUP BY model) USING (model)
WHERE vault_id IS NOT NULL
GROUP BY vault_id
