WITH spend AS (
    SELECT customer_id, sum(total_amount) FILTER (order_year = 2022) AS earlier,
           sum(total_amount) FILTER (order_year = 2023) AS later,
           coalesce(sum(total_amount) FILTER (order_year = 2024), 0) AS latest
    FROM sales GROUP BY ALL
)
SELECT customer_id, round(earlier)::DOUBLE AS rev_2022, round(later)::DOUBLE AS rev_2023,
       round(latest)::DOUBLE AS rev_2024,
       round((100 * later / earlier - 100)::DECIMAL(28, 8), 2)::DOUBLE AS yoy_change_pct
FROM spend
WHERE 0 < later AND later < earlier
ORDER BY yoy_change_pct, customer_id
LIMIT 20
