WITH priced AS (SELECT *, if(discount_pct IS NULL, NULL, round(net, 2)) AS due FROM model_rows)
SELECT line_no, order_id, discount_pct, total_amount, due::DOUBLE AS expected_amount,
       (total_amount - due)::DOUBLE AS difference,
       CASE total_amount = due WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS verdict
FROM priced
