WITH levelled AS (
    SELECT 'all' AS level, * REPLACE (NULL AS channel) FROM model_rows
    UNION ALL SELECT 'channel', * FROM model_rows
),
marked AS (
    SELECT *, min(order_date) OVER (PARTITION BY level, channel, customer_id) >= month_start AS is_new,
           count(DISTINCT order_id) OVER (PARTITION BY level, channel, customer_id, month_start) > 1 AS repeats
    FROM levelled
)
SELECT level, channel, month_start, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
       returning_customers / nullif(customers, 0) AS retention_rate,
       count(DISTINCT customer_id) FILTER (repeats) / nullif(customers, 0) AS repeat_rate,
       orders / nullif(customers, 0) AS orders_per_customer
FROM marked
WHERE month_start IS NOT NULL
GROUP BY level, channel, month_start
