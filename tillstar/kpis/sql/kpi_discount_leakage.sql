SELECT coalesce(sum(unit_price::DECIMAL(28, 2) * qty), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(total_amount), 0)::DOUBLE AS net_revenue,
       gross_revenue - net_revenue AS discount_leakage,
       100 * discount_leakage / nullif(gross_revenue, 0) AS leakage_pct,
       net_revenue / 12 AS avg_monthly_revenue
FROM valid_this_year
