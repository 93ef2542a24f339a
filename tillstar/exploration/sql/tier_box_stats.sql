WITH amounts AS (
    SELECT tier, total_amount::DECIMAL(24, 6) AS amount
    FROM wide WHERE tier_rank IS NOT NULL AND total_amount IS NOT NULL
),
boxes AS (SELECT tier, quantile_cont(amount, [0.25, 0.5, 0.75]) AS q FROM amounts GROUP BY tier),
judged AS (
    SELECT *, amount BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM amounts JOIN boxes USING (tier)
)
SELECT tier, count(*) AS row_count, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
       least(min(amount) FILTER (inside), q[1])::DOUBLE AS whisker_low,
       greatest(max(amount) FILTER (inside), q[3])::DOUBLE AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM judged
GROUP BY tier, q
