WITH categories AS (
    SELECT category, sum(total_amount) AS amount FROM sales JOIN products USING (product_id) GROUP BY ALL
),
running AS (
    SELECT *, nullif(sum(amount) OVER (), 0) AS total,
           sum(amount) OVER (ORDER BY amount DESC NULLS LAST, category NULLS FIRST) AS so_far
    FROM categories
)
SELECT category, round(amount)::DOUBLE AS revenue,
       round((100 * amount / total)::DECIMAL(28, 8), 2)::DOUBLE AS revenue_share_pct,
       round((100 * so_far / total)::DECIMAL(28, 8), 2)::DOUBLE AS cumulative_pct
FROM running
