WITH points AS (
    SELECT 'monthly_trend' AS chart, strftime(order_date, '%Y-%m-01') AS label, '' AS series, total_amount FROM wide
    UNION ALL SELECT 'category', category, '', total_amount FROM wide
    UNION ALL SELECT 'age_group', age_group, '', total_amount FROM wide
    UNION ALL SELECT 'channel_status', channel, status, total_amount FROM wide
    UNION ALL SELECT 'category_year', category, order_year::VARCHAR, total_amount FROM wide
),
plotted AS (SELECT *, 1 AS sale FROM points WHERE label IS NOT NULL AND series IS NOT NULL),
grid AS (
    FROM (SELECT DISTINCT chart, label FROM plotted) JOIN (SELECT DISTINCT chart, series FROM plotted) USING (chart)
)
SELECT chart, label, series, count(sale) AS orders,
       100 * count(sale) / sum(count(sale)) OVER (PARTITION BY chart) AS order_share_pct,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue, avg(total_amount) AS avg_order
FROM grid LEFT JOIN plotted USING (chart, label, series)
GROUP BY chart, label, series
