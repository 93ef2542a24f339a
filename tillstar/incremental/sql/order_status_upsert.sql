WITH states AS (
    FROM last_order_changes WHERE NOT is_deleted
    UNION ALL BY NAME FROM first_headers ANTI JOIN order_updates USING (order_id) WHERE order_id IS NOT NULL
),
tidied AS (
    SELECT * REPLACE (regexp_replace(channel, (FROM white_space), '', 'g') AS channel,
                      regexp_replace(status, (FROM white_space), '', 'g') AS status)
    FROM states
)
SELECT order_id, channel, discount_pct, status, (status IS NOT DISTINCT FROM 'Cancelled')::INT AS is_cancelled,
       (status IS NOT DISTINCT FROM 'Returned')::INT AS is_returned, update_id, changed_at
FROM tidied
