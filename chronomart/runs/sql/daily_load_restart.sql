WITH versions AS (
    SELECT *, lead(load_date) OVER (PARTITION BY table_name, id ORDER BY effective_date) AS closed_on
    FROM (
        SELECT 'dim_customers' AS table_name, customer_id AS id, effective_date, load_date FROM loaded_customers
        UNION ALL SELECT 'dim_products', product_id, effective_date, load_date FROM loaded_products)
)
SELECT table_name, count(*) FILTER (load_date = '2025-05-31') AS rows_added,
    count(*) FILTER (closed_on = '2025-05-31') AS rows_closed,
    count(id) AS total_rows, count(DISTINCT id) AS active_rows, count(id) AS distinct_keys
FROM (VALUES ('dim_customers'), ('dim_products')) d (table_name) LEFT JOIN versions USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'fact_sales', count(*), NULL, NULL, NULL, NULL FROM daily_facts WHERE load_date = '2025-05-31'
