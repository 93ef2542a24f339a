SELECT category,
       round(sum(total_amount) FILTER (order_year = 2022))::DOUBLE AS rev_2022,
       round(sum(total_amount) FILTER (order_year = 2023))::DOUBLE AS rev_2023,
       round(sum(total_amount) FILTER (order_year = 2024))::DOUBLE AS rev_2024,
       round((100 * rev_2024 / nullif(rev_2022, 0) - 100)::DECIMAL(28, 8), 2)::DOUBLE AS growth_2yr_pct
FROM sales JOIN products USING (product_id)
GROUP BY category
