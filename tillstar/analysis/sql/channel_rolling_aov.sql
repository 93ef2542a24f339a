WITH means AS (
    SELECT channel, order_year AS yr, order_month AS mo, round(avg(total_amount)::DECIMAL(28, 8), 2) AS shown
    FROM sales JOIN headers USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT channel, yr, mo, shown::DOUBLE AS avg_order,
       round((avg(shown) OVER recent)::DECIMAL(28, 8), 2)::DOUBLE AS rolling_3m_avg
FROM means
WINDOW recent AS (PARTITION BY channel ORDER BY yr, mo ROWS 2 PRECEDING)
