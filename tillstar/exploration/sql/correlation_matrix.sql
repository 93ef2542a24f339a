-- The blank row keeps all pairs in the result when no sale is complete.
WITH complete AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS(['qty', 'unit_price', 'total_amount', 'discount_pct'])::DOUBLE
    FROM wide
    WHERE COLUMNS(['qty', 'unit_price', 'total_amount', 'discount_pct']) IS NOT NULL
    UNION ALL BY NAME SELECT 0 AS row_no
),
cells AS (FROM complete UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no)))))
SELECT a.name AS column_a, b.name AS column_b, count(a.value) AS row_count,
       nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (row_no)
GROUP BY ALL
