WITH stages AS (
    FROM (VALUES ('initial', '2025-03-01'), ('daily', '9999-12-31'), ('idle', '9999-12-31')) AS s(stage, through)
), stored AS (
    SELECT 'staging_' || table_name AS table_name, load_date, check_value FROM staged_rows
    UNION ALL SELECT 'dim_customers', load_date, NULL FROM loaded_customers
    UNION ALL SELECT 'dim_products', load_date, NULL FROM loaded_products
    UNION ALL SELECT 'fact_sales', min(load_date), NULL FROM daily_facts GROUP BY order_id, product_id
), named AS (
    SELECT stage, through, unnest(['staging_customers', 'staging_products', 'staging_orders',
        'staging_order_details', 'dim_customers', 'dim_products', 'fact_sales']) AS table_name
    FROM stages
)
SELECT stage, n.table_name, count(load_date) AS row_count,
    CASE WHEN n.table_name = 'staging_order_details' THEN coalesce(max(check_value), 0)::VARCHAR
        WHEN n.table_name LIKE 'staging%'
        THEN strftime(epoch_ms(coalesce(max(check_value), 0)), '%Y-%m-%d %H:%M:%S') END AS last_value
FROM named n LEFT JOIN stored s ON s.table_name = n.table_name AND s.load_date <= n.through
GROUP BY stage, n.table_name
