WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS joined FROM sales WHERE order_date IS NOT NULL
)
SELECT strftime(joined, '%Y-%m') AS cohort_month, date_diff('month', joined, order_date)::INT AS months_since_first,
       count(DISTINCT customer_id) AS active_customers
FROM dated
WHERE months_since_first < 12
GROUP BY ALL
