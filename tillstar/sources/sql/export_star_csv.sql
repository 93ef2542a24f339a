-- Each table gets one blank row, so that an empty one keeps its columns in the result.
WITH cells AS (
    SELECT 'fact_sales' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM fact_sales t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customers' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM dim_customers t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_products' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM dim_products t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_orders' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM dim_orders t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM dim_date t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) - 1 AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN column_name SIMILAR TO '.*_id|.*category|city|tier|age_group|channel|status|day_name'
            THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM cells
GROUP BY table_name, column_name
