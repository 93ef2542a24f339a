SELECT COLUMNS(amount_fences.*)::DOUBLE, count(total_amount) AS outlier_count,
       100 * count(total_amount) / (SELECT nullif(count(*), 0) FROM wide) AS outlier_pct,
       coalesce(sum(total_amount), 0)::DOUBLE AS outlier_revenue
FROM amount_fences LEFT JOIN wide ON total_amount NOT BETWEEN lower_fence AND upper_fence
GROUP BY q1, q3, iqr, lower_fence, upper_fence
