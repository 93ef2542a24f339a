WITH months AS (
    SELECT order_year, order_month, sum(total_amount) AS amount FROM sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT shown.order_year, shown.order_month, round(shown.amount)::DOUBLE AS monthly_rev,
       round(sum(past.amount))::DOUBLE AS ytd_revenue
FROM months shown JOIN months past ON past.order_year = shown.order_year AND past.order_month <= shown.order_month
GROUP BY ALL
