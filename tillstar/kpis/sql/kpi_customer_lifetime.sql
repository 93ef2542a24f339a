WITH buyers AS (
    SELECT sum(total_amount)::DOUBLE AS ltv, count(DISTINCT order_id) AS bought
    FROM wide WHERE is_valid GROUP BY customer_id
)
SELECT count(*) AS customers, avg(ltv) AS avg_ltv, quantile_cont(ltv, 0.5) AS median_ltv,
       quantile_cont(ltv, 0.9) AS p90_ltv, 100 * avg((bought > 1)::INT) AS repeat_pct,
       avg(bought) AS orders_per_customer
FROM buyers
