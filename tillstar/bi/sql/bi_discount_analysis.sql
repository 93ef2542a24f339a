SELECT if(grouping(discount_pct) = 1, 'total', 'discount') AS level, discount_pct, count(DISTINCT order_id) AS orders,
       sum(gross)::DOUBLE AS gross_revenue, sum(gross - net)::DOUBLE AS discount_leakage,
       sum(net)::DOUBLE AS net_revenue,
       net_revenue / nullif(orders, 0) AS aov, discount_leakage / nullif(gross_revenue, 0) AS effective_discount
FROM model_rows
GROUP BY ROLLUP (discount_pct)
