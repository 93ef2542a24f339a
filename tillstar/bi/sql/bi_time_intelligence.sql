WITH monthly AS (
    SELECT category, month_start AS sold, sum(net) AS net FROM model_rows WHERE year IS NOT NULL GROUP BY ALL
),
all_months AS (SELECT list(DISTINCT date_trunc('month', date)::DATE) FROM dim_date),
seen_from AS (
    SELECT *, date_diff('month', sold, month_start) AS ago
    FROM (SELECT *, unnest((FROM all_months)) AS month_start FROM monthly)
)
SELECT category, month_start, monthname(month_start) AS month_name,
       (sum(net) FILTER (ago = 0))::DOUBLE AS revenue,
       (sum(net) FILTER (ago = 12))::DOUBLE AS revenue_py,
       (sum(net) FILTER (ago >= 0 AND year(sold) = year(month_start)))::DOUBLE AS revenue_ytd,
       (sum(net) FILTER (ago >= 12 AND year(sold) = year(month_start) - 1))::DOUBLE AS revenue_py_ytd,
       (sum(net) FILTER (ago BETWEEN 0 AND 2))::DOUBLE AS revenue_3m,
       coalesce(revenue, 0) / nullif(revenue_py, 0) - 1 AS yoy_growth,
       coalesce(revenue, 0) / nullif(sum(net) FILTER (ago = 1), 0) - 1 AS mom_growth
FROM seen_from
GROUP BY category, month_start
