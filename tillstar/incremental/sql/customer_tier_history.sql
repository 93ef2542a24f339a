WITH versions AS (
    FROM customer_states
    QUALIFY lag((city, tier)) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
        IS DISTINCT FROM (city, tier)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, city, tier, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
