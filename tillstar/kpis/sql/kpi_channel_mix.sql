SELECT channel, count(DISTINCT order_id) AS orders, sum(total_amount)::DOUBLE AS revenue,
       100 * revenue / (SELECT sum(total_amount) FROM valid_this_year) AS revenue_pct
FROM valid_this_year
WHERE channel IS NOT NULL
GROUP BY channel
