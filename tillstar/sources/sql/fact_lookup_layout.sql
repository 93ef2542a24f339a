WITH anchor AS (FROM sales WHERE total_amount IS NOT NULL ORDER BY total_amount DESC, order_id LIMIT 1),
found AS (
    SELECT 'order' AS lookup, * FROM sales SEMI JOIN anchor USING (order_id)
    UNION ALL SELECT 'customer', * FROM sales SEMI JOIN anchor USING (customer_id)
    UNION ALL SELECT 'product', * FROM sales SEMI JOIN anchor USING (product_id)
    UNION ALL SELECT 'date', * FROM sales SEMI JOIN anchor ON anchor.order_date - sales.order_date BETWEEN 0 AND 6
)
SELECT lookup, order_id, customer_id, product_id, order_date, qty, unit_price, total_amount FROM found
