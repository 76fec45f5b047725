WITH missing AS (
    SELECT 'customers' AS table_name, count(*) AS missing_rows FROM (
        SELECT * REPLACE (epoch_ms(last_updated) AS last_updated) FROM source_customers
        EXCEPT SELECT * EXCLUDE (load_date) FROM staging_customers)
    UNION ALL
    SELECT 'products', count(*) FROM (
        SELECT * REPLACE (price::DOUBLE::FLOAT AS price, epoch_ms(last_updated) AS last_updated)
        FROM source_products
        EXCEPT SELECT * EXCLUDE (load_date) FROM staging_products)
    UNION ALL
    SELECT 'orders', count(*) FROM (
        SELECT * REPLACE (epoch_ms(order_date) AS order_date, total_amount::DOUBLE::FLOAT AS total_amount)
        FROM source_orders
        EXCEPT SELECT * EXCLUDE (load_date) FROM staging_orders)
    UNION ALL
    SELECT 'order_details', count(*) FROM (
        SELECT * REPLACE (unit_price::DOUBLE::FLOAT AS unit_price) FROM source_order_details
        EXCEPT SELECT * EXCLUDE (load_date) FROM staging_order_details)
)
SELECT table_name, count(id) AS source_rows, count(id) - missing_rows AS landed_rows, missing_rows
FROM missing LEFT JOIN source_rows USING (table_name)
GROUP BY table_name, missing_rows
