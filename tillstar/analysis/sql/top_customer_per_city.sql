SELECT DISTINCT ON (city) city, customer_id, round(spend)::DOUBLE AS ltv
FROM (SELECT customer_id, sum(total_amount) AS spend FROM sales GROUP BY ALL) JOIN customers USING (customer_id)
ORDER BY city, spend DESC NULLS LAST, customer_id
