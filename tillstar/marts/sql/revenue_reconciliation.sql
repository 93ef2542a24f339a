WITH terms AS (
    SELECT order_date, total_amount AS query_revenue FROM sales
    UNION ALL BY NAME SELECT order_date, total_amount AS kpi_revenue FROM wide WHERE is_valid
    UNION ALL BY NAME SELECT order_date, net_amount AS mart_revenue FROM enriched
    UNION ALL BY NAME SELECT order_date, net AS bi_revenue FROM model_rows
)
SELECT strftime(order_date, '%Y%m')::INT AS year_month, coalesce(sum(COLUMNS('_revenue$')), 0)::DOUBLE
FROM terms
GROUP BY ALL
