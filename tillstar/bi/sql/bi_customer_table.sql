SELECT customer_id, count(DISTINCT order_id) AS orders, sum(net)::DOUBLE AS lifetime_value,
       max(order_date) AS last_order
FROM model_rows
GROUP BY customer_id
