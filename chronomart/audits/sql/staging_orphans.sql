WITH children AS (
    SELECT 'order_customer' AS relation, 'customers' AS table_name, customer_id AS id, load_date FROM staging_orders
    UNION ALL SELECT 'line_order', 'orders', order_id, load_date FROM staging_order_details
    UNION ALL SELECT 'line_product', 'products', product_id, load_date FROM staging_order_details
),
parents AS (
    SELECT table_name, id, min(load_date) AS parent_on FROM staged_rows GROUP BY ALL
)
SELECT relation, id AS parent_id, if(parent_on IS NULL, 'missing', 'late') AS status, min(load_date) AS child_on,
    parent_on, count(*) FILTER (parent_on IS NULL OR load_date < parent_on) AS orphan_rows
FROM children LEFT JOIN parents USING (table_name, id)
WHERE id IS NOT NULL
GROUP BY relation, id, parent_on
HAVING parent_on IS NULL OR parent_on > child_on
