WITH RECURSIVE trimmed AS (
    SELECT category, -1 AS rounds, count(*) AS sold, count(*) + 1 AS size_before,
           NULL::DECIMAL(28, 7) AS low, NULL::DECIMAL(28, 7) AS high, list(total_amount::DECIMAL(24, 6)) AS kept
    FROM sales JOIN products USING (product_id)
    WHERE is_valid AND category IS NOT NULL
    GROUP BY category
    UNION ALL
    SELECT category, rounds + 1, sold, len(kept), q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1),
           [x FOR x IN kept IF x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)]
    FROM trimmed
    JOIN (
        SELECT category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
        FROM (SELECT category, unnest(kept) AS x FROM trimmed) GROUP BY category
    ) USING (category)
    WHERE len(kept) < size_before
)
SELECT category, rounds, len(kept) AS kept_rows, sold - len(kept) AS removed_rows,
       low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence, list_avg(kept) AS kept_mean
FROM trimmed
WHERE len(kept) = size_before
