WITH cells AS (
    SELECT 'customers' AS table_name, NULL::FLOAT AS amount,
        6 - list_count([first_name, last_name, email, address, membership_tier, last_updated::VARCHAR]) AS nulls
    FROM source_customers
    UNION ALL
    SELECT 'products', price::FLOAT, 4 - list_count([product_name, category, price::VARCHAR, last_updated::VARCHAR])
    FROM source_products
    UNION ALL
    SELECT 'orders', total_amount::FLOAT,
        3 - list_count([customer_id::VARCHAR, order_date::VARCHAR, total_amount::VARCHAR])
    FROM source_orders
    UNION ALL
    SELECT 'order_details', unit_price::FLOAT, 2 - list_count([quantity, unit_price]) FROM source_order_details
)
SELECT t.table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id, max(check_value) AS max_check,
    (SELECT coalesce(sum(nulls), 0) FROM cells WHERE table_name = t.table_name)::BIGINT AS null_cells,
    (SELECT sum(amount::DOUBLE::DECIMAL(12, 2)) FROM cells WHERE table_name = t.table_name)::DECIMAL(28, 2)
        AS amount_sum
FROM tables t LEFT JOIN source_rows USING (table_name)
GROUP BY t.table_name
