SELECT table_name, load_date, verdict, count(*) AS row_count
FROM (
    SELECT 'customers' AS table_name, load_date, if(last_updated IS NULL, 'no_time', 'ok') AS verdict
    FROM staging_customers
    UNION ALL
    SELECT 'products', load_date,
        CASE WHEN last_updated IS NULL THEN 'no_time' WHEN price >= 0 THEN 'ok' ELSE 'bad_amount' END
    FROM staging_products
    UNION ALL
    SELECT 'orders', load_date,
        CASE WHEN order_date IS NULL THEN 'no_time' WHEN customer_id IS NULL THEN 'no_customer'
            WHEN total_amount >= 0 THEN 'ok' ELSE 'bad_amount' END
    FROM staging_orders
    UNION ALL
    SELECT 'order_details', load_date,
        CASE WHEN coalesce(quantity, 0) < 1 THEN 'bad_quantity' WHEN unit_price >= 0 THEN 'ok' ELSE 'bad_amount' END
    FROM staging_order_details
)
GROUP BY ALL
