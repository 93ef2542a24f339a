SELECT channel, status, count(*) AS orders, round(sum(total_amount))::DOUBLE AS revenue
FROM sales JOIN headers USING (order_id)
GROUP BY ALL
