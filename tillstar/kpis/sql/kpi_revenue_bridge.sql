WITH yearly AS (
    SELECT order_year, category, product_id, sum(qty) AS units, sum(total_amount) AS amount, amount / units AS price
    FROM wide WHERE is_valid GROUP BY order_year, category, product_id
),
compared AS (
    SELECT coalesce(was.category, now.category) AS category, was, now,
           sum(now.units + 0 * was.units) OVER same / sum(was.units + 0 * now.units) OVER same AS unit_growth
    FROM (FROM yearly WHERE order_year = 2023) was
    FULL JOIN (FROM yearly WHERE order_year = 2024) now USING (product_id)
    WINDOW same AS (PARTITION BY coalesce(was.category, now.category))
),
effects AS (
    SELECT category, sum(was.amount) AS prior_revenue,
           sum(was.amount * (unit_growth - 1)) FILTER (now.units > 0) AS volume_effect,
           sum((now.units - was.units * unit_growth) * was.price) AS mix_effect,
           sum(now.units * (now.price - was.price)) AS price_effect,
           sum(now.amount) FILTER (was.units IS NULL) AS new_products,
           -sum(was.amount) FILTER (now.units IS NULL) AS dropped_products,
           sum(now.amount) AS revenue
    FROM compared GROUP BY category
)
SELECT category, coalesce(COLUMNS(* EXCLUDE (category)), 0)::DOUBLE FROM effects
