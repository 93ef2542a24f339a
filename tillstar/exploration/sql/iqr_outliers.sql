SELECT order_id, customer_id, product_id, order_date, qty, unit_price, total_amount,
       if(total_amount > upper_fence, 'high', 'low') AS side
FROM wide JOIN amount_fences ON total_amount NOT BETWEEN lower_fence AND upper_fence
