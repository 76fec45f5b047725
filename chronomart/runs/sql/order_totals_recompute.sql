SELECT *, old_total IS DISTINCT FROM total_amount AS changed
FROM (
    SELECT order_id, customer_id, order_date, o.total_amount AS old_total,
        if(count(product_id) = 0, o.total_amount, sum(quantity * unit_price))::DECIMAL(28, 2) AS total_amount,
        count(product_id) AS line_count
    FROM source_orders o LEFT JOIN source_order_details USING (order_id)
    GROUP BY order_id, customer_id, order_date, o.total_amount
)
