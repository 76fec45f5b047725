SELECT order_id, product_id, customer_id, order_date, k.line_amount,
    CASE WHEN l.load_date IS NULL THEN 'no_order'
        WHEN order_date IS NULL THEN 'no_order_date'
        WHEN customer_id IS NULL THEN 'no_customer_id'
        WHEN customer_id NOT IN (SELECT customer_id FROM kept_customers) THEN 'unknown_customer'
        WHEN customer_effective IS NULL THEN 'before_first_customer_version'
        WHEN product_id NOT IN (SELECT product_id FROM kept_products) THEN 'unknown_product'
        ELSE 'before_first_product_version' END AS reason
FROM kept_lines k LEFT JOIN looked_up_lines l USING (order_id, product_id)
WHERE customer_effective IS NULL OR product_effective IS NULL
