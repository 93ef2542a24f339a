SELECT ['month', 'quarter', 'year'][bit_count(grouping(quarter, month)) + 1] AS level, year, quarter, month,
       sum(net)::DOUBLE AS revenue, sum(qty)::BIGINT AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       revenue / nullif(orders, 0) AS aov, revenue / nullif(customers, 0) AS revenue_per_customer
FROM model_rows
WHERE year IS NOT NULL
GROUP BY year, ROLLUP (quarter, month)
