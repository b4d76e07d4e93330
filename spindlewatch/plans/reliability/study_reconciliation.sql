WITH profile AS (
    SELECT coalesce(pieces[3], '') AS model, count(*) AS days,
           sum(try_cast(regexp_extract(pieces[5], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)) AS failures
    FROM day_file_lines WHERE line_no > 1 GROUP BY ALL
), report AS (
    SELECT model, count(*) AS days, sum(failure)::BIGINT AS failures
    FROM positional_rows WHERE in_day_file AND model IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT model, rank() OVER (ORDER BY rate DESC NULLS LAST) AS afr_rank,
           row_number() OVER (ORDER BY rate DESC NULLS LAST, model) AS list_no
    FROM (SELECT *, round(failures / days * 365 * 100, 4) AS rate FROM report)
    WHERE days >= least(50000, (SELECT sum(days) FROM report) / 200)
)
SELECT model, coalesce(p.days, 0) AS profile_days, coalesce(p.failures, 0) AS profile_failures,
       coalesce(r.days, 0) AS report_days, r.failures AS report_failures,
       profile_days = report_days AND profile_failures = coalesce(report_failures, 0) AS agrees,
       afr_rank::INT AS afr_rank, CASE WHEN list_no <= 20 THEN list_no::INT END AS sql_list_no
FROM profile p FULL JOIN report r USING (model) LEFT JOIN ranked USING (model)
