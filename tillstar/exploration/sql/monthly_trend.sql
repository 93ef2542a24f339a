SELECT date_trunc('month', order_date)::DATE AS month_start, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM wide
WHERE order_date IS NOT NULL
GROUP BY ALL
