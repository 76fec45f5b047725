WITH extracted AS (
    SELECT * FROM source_rows JOIN marks USING (table_name) WHERE check_value > mark
),
starts AS (
    SELECT table_name, id, check_value FROM staged_rows
    UNION
    SELECT table_name, id, check_value FROM extracted e
    WHERE NOT EXISTS (
        FROM staged_rows s WHERE s.table_name = e.table_name AND s.id = e.id AND s.check_value >= e.check_value)
)
SELECT * FROM (
    SELECT l.order_id, l.product_id, o.customer_id,
        (SELECT max(check_value) FROM starts WHERE table_name = 'customers' AND id = o.customer_id
            AND check_value <= epoch_ms(o.order_date)) AS customer_effective,
        (SELECT max(check_value) FROM starts WHERE table_name = 'products' AND id = l.product_id
            AND check_value <= epoch_ms(o.order_date)) AS product_effective,
        epoch_ms(o.order_date) AS order_date, l.quantity, l.unit_price::DOUBLE::FLOAT AS unit_price,
        o.total_amount::DOUBLE::FLOAT AS total_amount, year(o.order_date)::VARCHAR AS order_year
    FROM source_order_details l JOIN source_orders o ON o.order_id = l.order_id
    WHERE l.order_id IN (SELECT id FROM extracted WHERE table_name = 'order_details')
        AND l.order_id IN (SELECT id FROM extracted WHERE table_name = 'orders'))
WHERE customer_effective IS NOT NULL AND product_effective IS NOT NULL
