SELECT order_id, product_id, customer_id, epoch_ms(order_date) AS order_time, order_year,
    s.membership_tier AS tier_then, c.membership_tier AS tier_now, s.address AS address_then,
    s.product_name AS product_name_then, s.category AS category_then, p.category AS category_now,
    quantity, line_amount
FROM sales s
JOIN (FROM customer_history WHERE is_active) c USING (customer_id)
JOIN (FROM product_history WHERE is_active) p USING (product_id)
