WITH tiered AS (
    SELECT sales.*, tier
    FROM sales LEFT JOIN customer_states held
      ON held.customer_id = sales.customer_id AND coalesce(epoch_us(changed_at), -1e18) <= epoch_us(order_date)
    WHERE is_valid AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST) = 1
)
SELECT order_year, tier, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_amount)::DOUBLE AS revenue
FROM tiered
GROUP BY ALL
