WITH cells AS (
    SELECT ['status', 'channel', 'total'][bit_count(grouping(channel, status)) + 1] AS level, channel, status,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (status = 'Delivered') AS delivered,
           count(DISTINCT order_id) FILTER (status = 'Cancelled') AS cancelled,
           count(DISTINCT order_id) FILTER (status = 'Returned') AS returned
    FROM model_rows
    GROUP BY ROLLUP (channel, status)
)
SELECT cell.level, cell.channel, cell.status, cell.orders,
       wider.delivered / nullif(cell.orders, 0) AS fulfillment_rate,
       wider.cancelled / nullif(cell.orders, 0) AS cancellation_rate,
       wider.returned / nullif(cell.orders, 0) AS return_rate
FROM cells cell
JOIN cells wider ON wider.level = replace(cell.level, 'status', 'channel')
    AND wider.channel IS NOT DISTINCT FROM cell.channel
