SELECT count(DISTINCT order_id) AS total_orders,
       100 * count(DISTINCT order_id) FILTER (status = 'Cancelled') / nullif(total_orders, 0) AS cancellation_pct,
       100 * count(DISTINCT order_id) FILTER (status = 'Returned') / nullif(total_orders, 0) AS return_pct,
       100 * count(DISTINCT order_id) FILTER (status = 'Delivered') / nullif(total_orders, 0) AS fulfillment_pct,
       sum(qty) / total_orders AS units_per_order
FROM valid_this_year
