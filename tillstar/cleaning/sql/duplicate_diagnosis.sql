SELECT CASE
           WHEN (later.customer_id, later.product_id, later.order_date, later.qty, later.unit_price, later.total_amount)
                IS NOT DISTINCT FROM
                (kept.customer_id, kept.product_id, kept.order_date, kept.qty, kept.unit_price, kept.total_amount)
               THEN 'resent_copy'
           WHEN later.customer_id <> kept.customer_id OR later.order_date <> kept.order_date THEN 'reused_id'
           WHEN later.is_valid AND NOT kept.is_valid THEN 'correction'
           ELSE 'further_line'
       END AS kind,
       count(*) AS dropped_lines, count(DISTINCT kept.order_id) AS orders,
       coalesce(sum(later.total_amount) FILTER (later.is_valid), 0)::DOUBLE AS valid_amount
FROM identified_lines later JOIN first_lines kept ON later.order_id = kept.order_id AND later.line_no > kept.line_no
GROUP BY kind
