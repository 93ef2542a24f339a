SELECT customer_id, rank() OVER (ORDER BY customer_id) <= 20 AS in_preview
FROM (
    SELECT customer_id FROM wide WHERE category = 'Electronics'
    EXCEPT SELECT customer_id FROM wide WHERE category = 'Clothing'
)
