SELECT 1 AS step_no, 'gross_revenue' AS step, sum(gross)::DOUBLE AS amount FROM model_rows
UNION ALL SELECT 2, 'discount', sum(net - gross) FROM model_rows
UNION ALL SELECT 3, 'net_revenue', sum(net) FROM model_rows
