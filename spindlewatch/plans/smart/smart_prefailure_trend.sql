SELECT attribute, (failed_on - day)::INT AS days_before, count(*) AS drives,
       count(*) FILTER (reading > 0) / count(*) AS share_above_zero, median(reading::DOUBLE) AS median_reading
FROM daily_readings JOIN first_failures USING (serial_number)
WHERE attribute IN (5, 187, 188, 197, 198) AND failed_on - day BETWEEN 0 AND 30
GROUP BY 1, 2
