SELECT order_id, o.customer_id, order_date, effective_date, expiry_date, membership_tier, address
FROM source_orders o
LEFT JOIN customer_history c ON c.customer_id = o.customer_id
    AND effective_date <= epoch_ms(order_date) AND epoch_ms(order_date) < expiry_date
