SELECT order_id, product_id, k.quantity, k.unit_price, k.load_date,
    min(s.load_date) AS first_load_date, count(*) AS copies
FROM kept_lines k JOIN staging_order_details s USING (order_id, product_id)
GROUP BY ALL
