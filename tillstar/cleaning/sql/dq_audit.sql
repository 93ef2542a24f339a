UNPIVOT (
    SELECT count(*) AS rows_read,
           count(*) - count(COLUMNS(* EXCLUDE (line_no, received_at))) AS "null_\0",
           count(*) - (SELECT count(*) FROM identified_lines) AS dropped_null_id,
           (SELECT count(*) - count(DISTINCT order_id) FROM identified_lines) AS duplicates_removed,
           (SELECT count(*) FROM sales) AS rows_kept,
           (SELECT count(*) FROM sales WHERE total_amount <= 0) AS non_positive_amount
    FROM fact_sales
) ON COLUMNS(*) INTO NAME check_name VALUE row_count
