SELECT order_id, customer_id, epoch_ms(order_date) AS order_date, total_amount::DOUBLE::FLOAT AS total_amount,
    if(o.order_date IS NULL, 'undated', 'behind_mark') AS reason,
    (SELECT count(DISTINCT product_id) FROM staging_order_details WHERE order_id = o.order_id) AS waiting_lines
FROM source_orders o
WHERE order_id NOT IN (SELECT order_id FROM staging_orders)
    AND (o.order_date IS NULL OR epoch_ms(o.order_date) <= (SELECT mark FROM marks WHERE table_name = 'orders'))
