WITH matrix AS (
    SELECT ['sub_category', 'category', 'total'][bit_count(grouping(category, sub_category)) + 1] AS level,
           category, sub_category, sum(net)::DOUBLE AS revenue, sum(qty)::BIGINT AS units
    FROM model_rows
    GROUP BY ROLLUP (category, sub_category)
)
SELECT *, revenue / (SELECT nullif(sum(net), 0) FROM model_rows) AS contribution,
       revenue / (
           SELECT nullif(sum(net), 0) FROM model_rows m
           WHERE cell.level <> 'sub_category' OR m.sub_category IS NOT DISTINCT FROM cell.sub_category
       ) AS category_share,
       CASE WHEN level = 'sub_category' AND revenue IS NOT NULL THEN (
           SELECT 1 + count(*)::INT FROM matrix rival
           WHERE rival.level = cell.level AND rival.category IS NOT DISTINCT FROM cell.category
             AND rival.revenue > cell.revenue
       ) END AS sub_category_rank
FROM matrix cell
