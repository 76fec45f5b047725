SELECT order_id, product_id, customer_id,
    coalesce(l.customer_effective, c.since) AS customer_effective,
    coalesce(l.product_effective, p.since) AS product_effective,
    order_date, quantity, unit_price, total_amount, order_year,
    l.customer_effective IS NULL OR l.product_effective IS NULL AS assumed
FROM looked_up_lines l
JOIN (SELECT customer_id, min(effective_date) AS since FROM customer_history GROUP BY ALL) c USING (customer_id)
JOIN (SELECT product_id, min(effective_date) AS since FROM product_history GROUP BY ALL) p USING (product_id)
WHERE order_date IS NOT NULL
