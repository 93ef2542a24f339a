SELECT order_id, order_date, strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month, year_month,
       customer_id, city, tier, tier_rank, age_group, product_id, category, sub_category,
       channel, status, discount_pct, discount_tier, is_cancelled, is_returned,
       qty, unit_price, total_amount, 1 AS is_valid, net_amount::DOUBLE AS net_revenue,
       (unit_price::DECIMAL(28, 2) * qty)::DOUBLE AS gross_revenue, total_amount::DOUBLE / qty AS avg_unit_revenue
FROM enriched
