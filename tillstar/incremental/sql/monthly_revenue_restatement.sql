WITH netted AS (
    SELECT order_date,
           if(old.order_id IS NULL OR regexp_replace(old.status, (FROM white_space), '', 'g') = 'Cancelled',
              0, total_amount) AS was,
           CASE WHEN new.order_id IS NOT NULL THEN
               if(is_deleted OR regexp_replace(new.status, (FROM white_space), '', 'g') = 'Cancelled', 0, total_amount)
           END AS changed_to
    FROM sales LEFT JOIN first_headers old USING (order_id) LEFT JOIN last_order_changes new USING (order_id)
    WHERE is_valid AND order_date IS NOT NULL
)
SELECT strftime(order_date, '%Y%m')::INT AS year_month, sum(was)::DOUBLE AS revenue_before,
       sum(coalesce(changed_to, was))::DOUBLE AS revenue_after,
       sum(coalesce(changed_to - was, 0))::DOUBLE AS adjustment,
       count(*) FILTER (changed_to <> was) AS changed_orders
FROM netted
GROUP BY ALL
