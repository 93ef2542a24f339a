WITH cells AS (
    UNPIVOT (
        SELECT city, tier, age_group FROM dim_customers
        UNION ALL BY NAME SELECT category, sub_category FROM dim_products
        UNION ALL BY NAME SELECT channel, status FROM dim_orders
    ) ON COLUMNS(*) INTO NAME column_name VALUE spelling
),
spellings AS (
    SELECT column_name, spelling, lower(regexp_replace(spelling, (FROM white_space), '', 'g')) AS meaning, row_count
    FROM (SELECT column_name, spelling, count(*) AS row_count FROM cells GROUP BY ALL)
)
SELECT column_name, first(spelling) OVER (PARTITION BY column_name, meaning ORDER BY row_count DESC, spelling) AS usual,
       spelling, row_count
FROM spellings
QUALIFY spelling <> usual
