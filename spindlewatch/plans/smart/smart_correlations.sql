WITH cells AS (
    SELECT *
    FROM (
        SELECT row_number() OVER () AS row_no, failure, COLUMNS('^smart_(5|9|12|187|188|194|197|198|199)_raw$')
        FROM drive_snapshots
        -- A row of nulls counts for no pair, but names all of them even if the table is empty.
        UNION ALL BY NAME SELECT 0 AS row_no
    )
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT a.name AS column_a, b.name AS column_b, count(*) FILTER (a.v IS NOT NULL AND b.v IS NOT NULL) AS pair_rows,
       CASE WHEN count(DISTINCT a.v) FILTER (b.v IS NOT NULL) > 1 AND count(DISTINCT b.v) FILTER (a.v IS NOT NULL) > 1
            THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY 1, 2
