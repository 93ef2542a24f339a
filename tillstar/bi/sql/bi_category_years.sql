WITH grid AS (
    SELECT category, unnest((SELECT list(DISTINCT year) FROM dim_date)) AS year
    FROM (SELECT DISTINCT category FROM model_rows WHERE year IS NOT NULL)
),
cells AS (
    SELECT grid.category, grid.year, sum(net)::DOUBLE AS revenue, revenue / nullif(count(DISTINCT order_id), 0) AS aov
    FROM grid LEFT JOIN model_rows m ON m.year = grid.year AND m.category IS NOT DISTINCT FROM grid.category
    GROUP BY grid.category, grid.year
)
SELECT now.*, sign(now.revenue - past.revenue)::INT AS revenue_direction, sign(now.aov - past.aov)::INT AS aov_direction
FROM cells now LEFT JOIN cells past ON past.year = now.year - 1 AND past.category IS NOT DISTINCT FROM now.category
