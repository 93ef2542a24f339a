WITH owned AS (SELECT DISTINCT customer_id, category FROM wide WHERE category IS NOT NULL),
reach AS (SELECT category, count(*) AS buyers FROM owned GROUP BY ALL),
overlap AS (
    SELECT a.category AS one, b.category AS other, count(*) AS buyers
    FROM owned a JOIN owned b USING (customer_id) GROUP BY ALL
)
SELECT has.category AS has_category, offer.category AS offer_category, has.buyers AS has_buyers,
       coalesce(overlap.buyers, 0) AS both_buyers, has_buyers - both_buyers AS audience,
       both_buyers / has_buyers / offer.buyers * (SELECT count(DISTINCT customer_id) FROM owned) AS lift
FROM reach has
JOIN reach offer ON has.category <> offer.category
LEFT JOIN overlap ON one = has.category AND other = offer.category
