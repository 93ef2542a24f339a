SELECT tier, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       round(sum(total_amount))::DOUBLE AS revenue,
       round(avg(total_amount)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order
FROM sales JOIN customers USING (customer_id)
GROUP BY ALL
