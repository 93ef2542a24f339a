SELECT count(*) AS total_orders,
       count(*) FILTER (is_valid) AS valid_orders,
       count(*) FILTER (NOT is_valid) AS invalid_orders,
       coalesce(sum(total_amount) FILTER (is_valid), 0)::DOUBLE AS total_revenue,
       avg(total_amount) FILTER (is_valid) AS avg_order_value,
       min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM sales
