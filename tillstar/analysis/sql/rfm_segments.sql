WITH buyers AS (
    SELECT customer_id, max(order_date) AS latest, count(*) AS frequency, sum(total_amount) AS spend
    FROM sales GROUP BY ALL
)
SELECT customer_id, (DATE '2025-01-01' - latest)::INT AS recency_days, frequency, round(spend)::DOUBLE AS monetary,
       (ntile(5) OVER (ORDER BY latest NULLS FIRST, customer_id))::INT AS r_score,
       (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
       (ntile(5) OVER (ORDER BY spend NULLS FIRST, customer_id))::INT AS m_score,
       r_score + f_score + m_score AS total_rfm_score,
       CASE WHEN total_rfm_score >= 13 THEN 'Champion' WHEN total_rfm_score >= 10 THEN 'Loyal'
            WHEN total_rfm_score >= 7 THEN 'Potential'
            ELSE if(r_score <= 2, 'At Risk', 'Needs Attention') END AS rfm_segment
FROM buyers
