SELECT sub_category, sum(net)::DOUBLE AS revenue,
       if(revenue IS NULL, NULL, rank() OVER (ORDER BY sum(net) DESC NULLS LAST))::INT AS sub_category_rank
FROM model_rows
GROUP BY sub_category
