SELECT age_group, coalesce(sum(total_amount), 0)::DOUBLE AS revenue, count(*) AS orders, avg(total_amount) AS avg_order
FROM wide
WHERE age_group IS NOT NULL
GROUP BY age_group
