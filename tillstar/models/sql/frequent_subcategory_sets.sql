WITH RECURSIVE owned AS (
    SELECT DISTINCT customer_id, sub_category FROM wide WHERE is_valid AND sub_category IS NOT NULL
),
buyers AS (SELECT count(DISTINCT customer_id) FROM owned),
holders AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] AS names FROM owned
    UNION ALL
    SELECT customer_id, list_append(names, sub_category)
    FROM holders JOIN owned USING (customer_id)
    WHERE len(names) = 0 OR sub_category > names[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY names, sub_category) >= greatest(50 * 10, (FROM buyers))
)
SELECT names AS sub_categories, len(names)::INT AS set_size, count(*) AS customers, count(*) / (FROM buyers) AS support
FROM holders
WHERE len(names) > 0
GROUP BY names
