SELECT concat_ws(',', if(grouping(year) = 0, 'year', NULL), if(grouping(quarter) = 0, 'quarter', NULL),
                 if(grouping(category) = 0, 'category', NULL), if(grouping(city) = 0, 'city', NULL),
                 if(grouping(tier) = 0, 'tier', NULL)) AS sliced_by,
       year, quarter, category, city, tier, sum(net)::DOUBLE AS revenue, sum(qty)::BIGINT AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM model_rows
GROUP BY CUBE (year, quarter, category, city, tier)
