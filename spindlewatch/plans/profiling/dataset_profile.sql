WITH data AS (
    SELECT pieces,
           [try_cast(regexp_extract(piece, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR piece IN pieces[1:5]] AS numbers
    FROM day_file_lines WHERE line_no > 1
)
SELECT (SELECT coalesce(sum(strlen(line) + 1), 0)::BIGINT FROM snapshot_lines) AS total_bytes,
       (SELECT count(DISTINCT path) FROM text_lines) AS csv_files,
       count(*) AS row_count, count(DISTINCT coalesce(pieces[3], '')) AS unique_models,
       count(*) FILTER (numbers[5] = 1) AS failure_count,
       count(*) FILTER (pieces[5] = '1' AND len(pieces) > 5) AS pattern_failure_count,
       avg(coalesce(numbers[4], 0)) / 1e12 AS average_capacity_tb
FROM data
