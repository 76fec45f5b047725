SELECT order_id, product_id, customer_id, customer_effective, product_effective, order_date, quantity,
    unit_price, total_amount, order_year, row_number() OVER (ORDER BY order_id, product_id) <= 10 AS in_preview
FROM sales WHERE order_year = '2024'
