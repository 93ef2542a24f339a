WITH years AS (
    SELECT order_year, coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue, avg(total_amount) AS avg_order_value,
           count(DISTINCT order_id)::DOUBLE AS total_orders, count(DISTINCT customer_id)::DOUBLE AS active_customers,
           total_revenue / nullif(active_customers, 0) AS revenue_per_customer
    FROM (SELECT unnest([2023, 2024]) AS order_year) LEFT JOIN (FROM wide WHERE is_valid) USING (order_year)
    GROUP BY order_year
),
metrics AS (
    SELECT metric, max(figure) FILTER (order_year = 2024) AS value,
           max(figure) FILTER (order_year = 2023) AS prior_value
    FROM years UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE (order_year))))
    GROUP BY metric
)
SELECT *, round_even(100 * (value - prior_value) / nullif(prior_value, 0), 2) AS yoy_pct,
       CASE WHEN metric IN ('total_orders', 'active_customers') THEN format('{:,}', value::BIGINT)
            WHEN value < 100000 THEN format('₹{:,}', round_even(value, 0)::BIGINT)
            WHEN value < 10000000 THEN printf('₹%.2f L', round_even(value / 1000, 0) / 100)
            ELSE printf('₹%.2f Cr', round_even(value / 100000, 0) / 100) END AS display
FROM metrics
