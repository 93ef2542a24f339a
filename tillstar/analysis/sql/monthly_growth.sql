SELECT order_year AS yr, order_month AS mo, round(sum(total_amount))::DOUBLE AS revenue,
       lag(revenue) OVER (ORDER BY order_year, order_month) AS prev_month_rev,
       round((100 * revenue / nullif(prev_month_rev, 0) - 100)::DECIMAL(28, 8), 2)::DOUBLE AS mom_growth_pct
FROM sales
WHERE order_date IS NOT NULL
GROUP BY order_year, order_month
