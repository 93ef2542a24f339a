SELECT customer_id, city, tier, tier_rank, age_group, count(DISTINCT order_id) AS total_orders,
       sum(net_amount)::DOUBLE AS lifetime_value, avg(total_amount) AS avg_order_value,
       min(order_date) AS first_order, max(order_date) AS last_order, (last_order - first_order)::INT AS tenure_days
FROM enriched
GROUP BY ALL
