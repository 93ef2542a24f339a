SELECT category, sub_category, count(*) AS orders, sum(qty)::BIGINT AS units_sold,
       round(sum(total_amount))::DOUBLE AS revenue
FROM sales JOIN products USING (product_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST, sub_category NULLS FIRST
LIMIT 10
