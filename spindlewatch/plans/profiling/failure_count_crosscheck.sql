WITH marked AS (
    SELECT path, line_no > 1 AND text <> '' AS is_data,
           is_data AND len(pieces) > 5 AND pieces[5] = '1' AS by_pattern,
           is_data AND regexp_full_match(coalesce(fields[5], ''), '\+?0*1') AS by_parsing
    FROM day_file_lines
)
SELECT path, count(*) FILTER (is_data) AS data_lines, count(*) FILTER (by_pattern) AS pattern_failures,
       count(*) FILTER (by_parsing) AS parsed_failures, count(*) FILTER (by_pattern <> by_parsing) AS disagreeing_lines
FROM marked GROUP BY path
