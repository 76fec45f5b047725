SELECT order_id, o.total_amount AS old_total, sum(quantity * unit_price)::DECIMAL(28, 2) AS total_amount,
    count(*) AS line_count
FROM source_orders o JOIN source_order_details USING (order_id)
WHERE order_id > (SELECT mark FROM marks WHERE table_name = 'order_details')
GROUP BY order_id, o.total_amount
