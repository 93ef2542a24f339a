SELECT category,
       coalesce(sum(total_amount) FILTER (order_year = 2022), 0)::DOUBLE AS rev_2022,
       coalesce(sum(total_amount) FILTER (order_year = 2023), 0)::DOUBLE AS rev_2023,
       coalesce(sum(total_amount) FILTER (order_year = 2024), 0)::DOUBLE AS rev_2024
FROM wide
WHERE category IS NOT NULL AND order_date IS NOT NULL
GROUP BY category
