SELECT breakdown, label, sum(net)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
       revenue / nullif(orders, 0) AS aov
FROM model_rows UNPIVOT INCLUDE NULLS (label FOR breakdown IN (tier, city, age_group))
GROUP BY breakdown, label
