-- The intermediate tables that the other statements read. Each statement uses only those it names.
WITH white_space AS (SELECT '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$' AS at_the_ends),

first_customers AS (FROM dim_customers QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)),
first_products AS (FROM dim_products QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)),
first_headers AS (FROM dim_orders QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)),
last_order_changes AS (
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
identified_lines AS (
    SELECT *, coalesce(total_amount > 0 AND qty > 0, false) AS is_valid
    FROM fact_sales
    WHERE order_id || customer_id || product_id IS NOT NULL
),
first_lines AS (FROM identified_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)),

-- The cleaned star.
sales AS (
    SELECT * EXCLUDE (line_no, received_at),
           year(order_date)::INT AS order_year,
           month(order_date)::INT AS order_month,
           quarter(order_date)::INT AS order_quarter,
           week(order_date)::INT AS order_week,
           CASE WHEN total_amount <= 0 THEN NULL WHEN total_amount <= 1000 THEN 'micro'
                WHEN total_amount <= 5000 THEN 'small' WHEN total_amount <= 20000 THEN 'medium'
                WHEN total_amount <= 50000 THEN 'large' WHEN total_amount > 50000 THEN 'mega' END AS revenue_band
    FROM first_lines
),
customer_words AS (
    SELECT * REPLACE (
        regexp_extract_all(regexp_replace(city, (FROM white_space), '', 'g'), '\pL+|\PL+') AS city,
        regexp_extract_all(regexp_replace(tier, (FROM white_space), '', 'g'), '\pL+|\PL+') AS tier
    )
    FROM (FROM first_customers UNION ALL BY NAME FROM customer_updates)
),
tidy_customer_rows AS (
    SELECT * REPLACE (
        list_reduce([upper(run[1]) || lower(run[2:]) FOR run IN city], lambda a, b: a || b, '') AS city,
        list_reduce([upper(run[1]) || lower(run[2:]) FOR run IN tier], lambda a, b: a || b, '') AS tier
    )
    FROM customer_words
),
customer_states AS (
    FROM tidy_customer_rows
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
customers AS (
    SELECT customer_id, city, tier, age_group,
           list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], tier) AS tier_rank
    FROM tidy_customer_rows
    WHERE changed_at IS NULL
),
products AS (
    SELECT *, category || ' | ' || sub_category AS product_key
    FROM (
        SELECT product_id,
               regexp_replace(category, (FROM white_space), '', 'g') AS category,
               regexp_replace(sub_category, (FROM white_space), '', 'g') AS sub_category
        FROM first_products
    )
),
headers AS (
    SELECT *,
           (status IS NOT DISTINCT FROM 'Cancelled')::INT AS is_cancelled,
           (status IS NOT DISTINCT FROM 'Returned')::INT AS is_returned,
           CASE WHEN discount_pct = 0 THEN 'no_discount' WHEN discount_pct BETWEEN 1 AND 10 THEN 'low'
                WHEN discount_pct BETWEEN 11 AND 20 THEN 'medium'
                WHEN discount_pct BETWEEN 21 AND 100 THEN 'high' END AS discount_tier
    FROM (
        SELECT line_no, order_id, regexp_replace(channel, (FROM white_space), '', 'g') AS channel,
               discount_pct, regexp_replace(status, (FROM white_space), '', 'g') AS status
        FROM dim_orders
    )
),
wide AS (
    SELECT * EXCLUDE (line_no)
    FROM sales
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN headers USING (order_id)
),
valid_this_year AS (FROM wide WHERE is_valid AND order_year = 2024),
amount_fences AS (
    SELECT quantile_cont(total_amount::DECIMAL(24, 6), 0.25) AS q1,
           quantile_cont(total_amount::DECIMAL(24, 6), 0.75) AS q3,
           q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM wide
),

-- The staging layer and the enriched mart.
staged_headers AS (
    SELECT line_no, order_id, trim(channel, ' ') AS channel, trim(status, ' ') AS status, discount_pct,
           (trim(dim_orders.status, ' ') IS NOT DISTINCT FROM 'Cancelled')::INT AS is_cancelled,
           (trim(dim_orders.status, ' ') IS NOT DISTINCT FROM 'Returned')::INT AS is_returned,
           CASE WHEN discount_pct = 0 THEN 'no_discount' WHEN discount_pct <= 10 THEN 'low'
                WHEN discount_pct <= 20 THEN 'medium' ELSE 'high' END AS discount_tier
    FROM dim_orders
),
staged_customers AS (
    SELECT line_no, customer_id, trim(city, ' ') AS city, trim(tier, ' ') AS tier,
           trim(age_group, ' ') AS age_group,
           coalesce(list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], dim_customers.tier), 0) AS tier_rank
    FROM dim_customers
),
enriched AS (
    SELECT *, strftime(order_date, '%Y%m')::INT AS year_month,
           CASE is_cancelled WHEN 0 THEN total_amount WHEN 1 THEN 0 END AS net_amount
    FROM (SELECT * EXCLUDE (line_no, received_at) FROM identified_lines WHERE is_valid)
    LEFT JOIN (SELECT * EXCLUDE (line_no) FROM staged_customers) USING (customer_id)
    LEFT JOIN (SELECT * EXCLUDE (line_no) FROM dim_products) USING (product_id)
    LEFT JOIN (SELECT * EXCLUDE (line_no) FROM staged_headers) USING (order_id)
),

-- The BI model, flattened.
model_rows AS (
    SELECT fact_sales.*, channel, discount_pct, status, category, sub_category, city, tier, age_group,
           year, quarter, month, date_trunc('month', date)::DATE AS month_start,
           qty * unit_price::DECIMAL(28, 2) AS gross,
           gross * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM fact_sales
    LEFT JOIN first_headers USING (order_id)
    LEFT JOIN first_products USING (product_id)
    LEFT JOIN first_customers USING (customer_id)
    LEFT JOIN dim_date ON date = order_date
)
