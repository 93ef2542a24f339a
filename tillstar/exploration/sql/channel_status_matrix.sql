WITH plotted AS (FROM wide WHERE channel IS NOT NULL AND status IS NOT NULL)
SELECT channel, status, count(order_id) AS orders
FROM (SELECT DISTINCT channel, unnest((SELECT list(DISTINCT status) FROM plotted)) AS status FROM plotted)
LEFT JOIN plotted USING (channel, status)
GROUP BY ALL
