WITH buyers AS (
    SELECT sum(total_amount) AS ltv, (ntile(10) OVER (ORDER BY sum(total_amount) DESC, customer_id))::INT AS decile
    FROM wide WHERE is_valid GROUP BY customer_id
)
SELECT decile, count(*) AS customers, min(ltv)::DOUBLE AS lowest_ltv, sum(ltv)::DOUBLE AS revenue,
       100 * revenue / sum(revenue) OVER () AS revenue_pct,
       100 * sum(revenue) OVER (ORDER BY decile) / sum(revenue) OVER () AS cumulative_pct
FROM buyers
GROUP BY decile
