-- Here and elsewhere, a quotient passes through a decimal so that an exact half is rounded as one.
SELECT count(*) AS total_orders, sum(total_amount)::DOUBLE AS total_revenue,
       round(avg(total_amount)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM sales
