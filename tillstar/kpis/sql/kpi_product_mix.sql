SELECT 'category' AS section, category AS label, sum(total_amount)::DOUBLE AS value,
       100 * value / any_value(total) AS share_pct, repeat('█', floor(share_pct / 2)::INT) AS bar
FROM (SELECT *, sum(total_amount) OVER () AS total FROM valid_this_year)
WHERE category IS NOT NULL
GROUP BY category
UNION ALL BY NAME (
    SELECT 'top_sub_category' AS section, sub_category AS label, sum(total_amount)::DOUBLE AS value
    FROM valid_this_year WHERE sub_category IS NOT NULL GROUP BY ALL ORDER BY value DESC, label LIMIT 3
)
UNION ALL BY NAME
SELECT 'discount' AS section, discount_pct::VARCHAR AS label, avg(total_amount) AS value
FROM valid_this_year WHERE discount_pct IN (0, 10, 20, 30) GROUP BY ALL
