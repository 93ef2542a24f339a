WITH scaled AS (
    SELECT 'linear' AS scale, total_amount::DOUBLE AS x FROM wide WHERE total_amount IS NOT NULL
    UNION ALL SELECT 'log', ln(1 + total_amount) FROM wide WHERE total_amount > -1
),
ranges AS (
    SELECT scale, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM scaled GROUP BY scale
),
bins AS (
    SELECT scale, bin_no, low + (high - low) * (bin_no - 1) / 60 AS lower_edge,
           low + (high - low) * bin_no / 60 AS upper_edge
    FROM (SELECT *, unnest(range(1, 61))::INT AS bin_no FROM ranges)
)
SELECT bins.*, count(x) AS row_count
FROM bins
LEFT JOIN scaled ON scaled.scale = bins.scale AND x >= lower_edge AND x < if(bin_no = 60, 'inf'::DOUBLE, upper_edge)
GROUP BY ALL
