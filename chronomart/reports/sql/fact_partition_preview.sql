SELECT order_year, row_number() OVER (PARTITION BY order_year ORDER BY order_id, product_id)::INTEGER AS row_no,
    order_id, product_id, customer_id, order_date, quantity, unit_price, total_amount
FROM sales
QUALIFY row_no <= 10
