SELECT category, sub_category, count(DISTINCT order_id) AS total_orders, sum(qty)::BIGINT AS total_units,
       sum(net_amount)::DOUBLE AS total_revenue, avg(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_buyers
FROM enriched
GROUP BY ALL
