WITH buyers AS (
    SELECT as_of, customer_id, max(order_date) AS latest, count(*) AS frequency, sum(total_amount) AS spend
    FROM sales JOIN (VALUES (DATE '2024-01-01'), (DATE '2025-01-01')) days(as_of) ON order_date < as_of
    GROUP BY ALL
),
segmented AS (
    SELECT as_of, customer_id,
           ntile(5) OVER (PARTITION BY as_of ORDER BY latest, customer_id) AS recency,
           recency + ntile(5) OVER (PARTITION BY as_of ORDER BY frequency, customer_id)
                   + ntile(5) OVER (PARTITION BY as_of ORDER BY spend NULLS FIRST, customer_id) AS score,
           CASE WHEN score >= 13 THEN 'Champion' WHEN score >= 10 THEN 'Loyal' WHEN score >= 7 THEN 'Potential'
                ELSE if(recency <= 2, 'At Risk', 'Needs Attention') END AS segment
    FROM buyers
),
moves AS (
    SELECT coalesce(max(segment) FILTER (year(as_of) = 2024), 'New') AS from_segment,
           max(segment) FILTER (year(as_of) = 2025) AS to_segment
    FROM segmented GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_pct
FROM moves
GROUP BY from_segment, to_segment
