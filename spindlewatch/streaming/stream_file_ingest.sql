SELECT DISTINCT date, serial_number, model, capacity_bytes, failure
FROM positional_rows
WHERE date IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL
