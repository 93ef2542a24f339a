SELECT discount_pct, count(*) AS orders, round(avg(total_amount)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value,
       round(sum(total_amount))::DOUBLE AS total_revenue, round(avg(qty)::DECIMAL(28, 8), 2)::DOUBLE AS avg_qty
FROM sales JOIN headers USING (order_id)
GROUP BY ALL
