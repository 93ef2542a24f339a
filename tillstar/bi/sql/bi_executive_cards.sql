WITH years AS (
    SELECT year, sum(net)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders, revenue / nullif(orders, 0) AS aov,
           (sum(net) FILTER (month(order_date) <= 9))::DOUBLE AS revenue_ytd
    FROM (SELECT DISTINCT year FROM dim_date) LEFT JOIN model_rows USING (year)
    GROUP BY year
)
SELECT now.year, now.revenue, now.orders, now.aov,
       coalesce(now.revenue, 0) / nullif(past.revenue, 0) - 1 AS revenue_yoy,
       now.orders / nullif(past.orders, 0) - 1 AS orders_yoy,
       coalesce(now.aov, 0) / nullif(past.aov, 0) - 1 AS aov_yoy,
       now.revenue_ytd, now.revenue_ytd / nullif(past.revenue, 0) AS target_progress
FROM years now LEFT JOIN years past ON past.year = now.year - 1
