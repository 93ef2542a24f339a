WITH span AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM fact_sales),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT date, month(date)::INT AS month, year(date)::INT AS year, quarter(date)::INT AS quarter,
       week(date)::INT AS week, dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
       monthname(date) AS month_name, format('Q{} {}', quarter(date), year(date)) AS quarter_label
FROM days ANTI JOIN dim_date USING (date)
