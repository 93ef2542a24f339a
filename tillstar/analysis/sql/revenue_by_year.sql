SELECT order_year, count(*) AS orders, round(sum(total_amount))::DOUBLE AS revenue,
       round(avg(total_amount)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order
FROM sales
GROUP BY ALL
