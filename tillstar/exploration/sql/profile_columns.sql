-- The blank row keeps all columns in the result when there are no sales.
WITH padded AS (FROM wide UNION ALL BY NAME SELECT NULL AS order_id),
texts AS (
    FROM (SELECT COLUMNS('_id$|_band$|category$|_key$|^city$|tier$|^age_group$|^channel$|^status$') FROM padded)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
numbers AS (
    FROM (
        SELECT (order_date - DATE '1970-01-01')::DOUBLE AS order_date,
               COLUMNS('^qty$|^is_|_(price|amount|rank|pct|year|month|quarter|week)$')::DOUBLE
        FROM padded
    ) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(text) AS non_null_count, count(DISTINCT text) AS unique_count FROM texts GROUP BY ALL
UNION ALL BY NAME
SELECT column_name, count(number) AS non_null_count, avg(number) AS mean_value,
       if(column_name = 'order_date', NULL, stddev_samp(number)) AS std_value,
       min(number) AS min_value, max(number) AS max_value
FROM numbers GROUP BY column_name
