WITH active AS (
    SELECT DISTINCT customer_id,
           customer_id IN (SELECT customer_id FROM sales WHERE is_valid AND order_year < 2024) AS known
    FROM valid_this_year
)
SELECT count(*) AS active_customers, count(*) FILTER (NOT known) AS new_customers,
       count(*) FILTER (known) AS returning_customers,
       100 * avg((NOT known)::INT) AS new_pct, 100 * avg(known::INT) AS returning_pct
FROM active
