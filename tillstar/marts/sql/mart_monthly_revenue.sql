SELECT strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month, year_month,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(net_amount)::DOUBLE AS total_revenue, avg(total_amount) AS avg_order_value,
       sum(qty)::BIGINT AS units_sold
FROM enriched
GROUP BY ALL
