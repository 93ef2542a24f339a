WITH days AS (
    SELECT date, year, unnest(['date', 'week', 'day_name', 'is_weekend']) AS level,
           unnest([date::TEXT, week::TEXT, day_name, is_weekend::TEXT]) AS label
    FROM dim_date
),
periods AS (
    SELECT level, year, label, max(date) AS last_date,
           list((date - INTERVAL 1 YEAR)::DATE) AS year_back, list((date - INTERVAL 1 MONTH)::DATE) AS month_back,
           if(last_date = last_day(last_date), last_day(last_date - INTERVAL 3 MONTH), last_date - INTERVAL 3 MONTH)
               AS quarter_back
    FROM days
    GROUP BY level, year, label
),
daily AS (SELECT order_date AS sold, sum(net) AS net FROM model_rows WHERE year IS NOT NULL GROUP BY ALL),
looking_back AS (
    SELECT level, year, label,
           sum(net) FILTER (list_contains(year_back, sold)) AS py,
           sum(net) FILTER (list_contains(month_back, sold)) AS pm,
           sum(net) FILTER (year(sold) = year(last_date)) AS ytd,
           sum(net) FILTER (year(sold) = year(last_date) - 1 AND sold <= last_date - INTERVAL 1 YEAR) AS py_ytd,
           sum(net) FILTER (sold > quarter_back) AS three_months
    FROM periods LEFT JOIN daily ON sold <= last_date
    GROUP BY ALL
),
own AS (
    SELECT level, days.year, label, sum(net) AS net, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers
    FROM days LEFT JOIN model_rows ON date = order_date
    GROUP BY ALL
)
SELECT level, year, label, net::DOUBLE AS revenue, orders, customers, py::DOUBLE AS revenue_py,
       ytd::DOUBLE AS revenue_ytd, py_ytd::DOUBLE AS revenue_py_ytd, three_months::DOUBLE AS revenue_3m,
       (coalesce(net, 0) - py) / nullif(py, 0) AS yoy_growth, (coalesce(net, 0) - pm) / nullif(pm, 0) AS mom_growth
FROM own JOIN looking_back USING (level, year, label)
