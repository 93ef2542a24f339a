SELECT category, coalesce(sum(total_amount), 0)::DOUBLE AS revenue, count(*) AS orders,
       100 * orders / (SELECT count(category) FROM wide) AS order_share_pct
FROM wide
WHERE category IS NOT NULL
GROUP BY category
