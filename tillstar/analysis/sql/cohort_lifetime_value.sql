WITH counted AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort,
           date_diff('month', cohort, order_date) AS age
    FROM sales WHERE is_valid AND order_date <= DATE '2024-12-31'
),
grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size, unnest(range(12)) AS age FROM counted GROUP BY cohort
),
cells AS (
    SELECT cohort, age, cohort_size, count(DISTINCT customer_id) AS active, coalesce(sum(total_amount), 0) AS amount
    FROM grid LEFT JOIN counted USING (cohort, age)
    WHERE cohort + to_months(age::INT) <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, age::INT AS months_since_first, cohort_size,
       100 * active / cohort_size AS retention_pct, amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort ORDER BY age))::DOUBLE / cohort_size AS cumulative_value
FROM cells
