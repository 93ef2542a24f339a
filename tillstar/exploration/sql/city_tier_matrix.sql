SELECT city,
       coalesce(sum(total_amount) FILTER (tier = 'Bronze'), 0)::DOUBLE AS bronze,
       coalesce(sum(total_amount) FILTER (tier = 'Silver'), 0)::DOUBLE AS silver,
       coalesce(sum(total_amount) FILTER (tier = 'Gold'), 0)::DOUBLE AS gold,
       coalesce(sum(total_amount) FILTER (tier = 'Platinum'), 0)::DOUBLE AS platinum
FROM wide
WHERE city IS NOT NULL AND tier IS NOT NULL
GROUP BY city
