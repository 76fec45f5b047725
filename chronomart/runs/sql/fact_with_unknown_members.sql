SELECT order_id, product_id, customer_id, customer_effective, product_effective, order_date, quantity,
    unit_price, total_amount, order_year, line_amount
FROM looked_up_lines
