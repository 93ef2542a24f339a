SELECT revenue_band, count(order_id) AS orders
FROM (SELECT unnest(['micro', 'small', 'medium', 'large', 'mega']) AS revenue_band)
LEFT JOIN sales USING (revenue_band)
GROUP BY ALL
