WITH wanted AS (
    SELECT unnest([2022, 2023, 2024]) AS bookmark, dataset
    FROM unnest(['total', 'month', 'category', 'sub_category', 'category,sub_category', 'tier', 'city', 'age_group',
                 'customer_id', 'discount_pct', 'channel', 'channel,status']) AS names(dataset)
),
groups AS (
    SELECT bookmark, dataset,
           CASE WHEN dataset = 'total' THEN sum(gross - net)
                WHEN dataset = 'month' THEN count(DISTINCT customer_id) FILTER (first_day >= month_start)
                WHEN dataset = 'category,sub_category' THEN sum(qty)
                WHEN dataset IN ('age_group', 'discount_pct') THEN sum(net) / nullif(count(DISTINCT order_id), 0)
                WHEN dataset IN ('tier', 'channel', 'channel,status') THEN count(DISTINCT order_id)
                ELSE sum(net) END::DOUBLE AS control
    FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day FROM model_rows)
    JOIN (SELECT *, string_split(dataset, ',') AS keys FROM wanted) ON year = bookmark
    GROUP BY bookmark, dataset, if('month' IN keys, month, NULL), if('category' IN keys, category, NULL),
             if('sub_category' IN keys, sub_category, NULL), if('tier' IN keys, tier, NULL),
             if('city' IN keys, city, NULL), if('age_group' IN keys, age_group, NULL),
             if('customer_id' IN keys, customer_id, NULL), if('discount_pct' IN keys, discount_pct, NULL),
             if('channel' IN keys, channel, NULL), if('status' IN keys, status, NULL)
)
SELECT bookmark, dataset, count(groups.dataset) AS row_count, sum(control) AS control_total,
       max(control) AS control_max
FROM wanted LEFT JOIN groups USING (bookmark, dataset)
GROUP BY bookmark, dataset
