WITH arrivals AS (
    SELECT *, 1 + (epoch_us(received_at) >= epoch_us(TIMESTAMP '2024-11-01'))::INT
                + (epoch_us(received_at) >= epoch_us(TIMESTAMP '2024-12-01'))::INT AS batch_no,
           order_id || customer_id || product_id IS NULL AS lacks_id
    FROM fact_sales
),
batches AS (SELECT unnest([1, 2, 3]) AS batch_no),
stored AS (
    SELECT batches.batch_no, order_id, min(arrivals.batch_no) AS first_seen,
           arg_min(arrivals.batch_no, line_no) AS winner_seen, arg_min_null(total_amount, line_no) AS amount
    FROM batches JOIN arrivals ON arrivals.batch_no <= batches.batch_no AND NOT lacks_id
    GROUP BY ALL
),
received AS (
    SELECT batch_no, count(line_no) AS rows_read, count(*) FILTER (lacks_id) AS null_id_rows
    FROM batches LEFT JOIN arrivals USING (batch_no) GROUP BY ALL
)
SELECT batch_no, rows_read, null_id_rows, count(*) FILTER (first_seen = batch_no) AS inserted,
       count(*) FILTER (first_seen < batch_no AND winner_seen = batch_no) AS replaced,
       rows_read - null_id_rows - inserted - replaced AS ignored,
       count(order_id) AS table_rows, coalesce(sum(amount), 0)::DOUBLE AS table_amount
FROM received LEFT JOIN stored USING (batch_no)
GROUP BY batch_no, rows_read, null_id_rows
