WITH cells AS (
    SELECT unnest(['first_name', 'last_name', 'email', 'address', 'membership_tier']) AS column_name,
        unnest([first_name, last_name, email, address, membership_tier]) AS value, load_date
    FROM staging_customers
    UNION ALL
    SELECT unnest(['product_name', 'category']), unnest([product_name, category]), load_date FROM staging_products
),
attributes AS (
    SELECT 'customers' AS table_name,
        unnest(['first_name', 'last_name', 'email', 'address', 'membership_tier']) AS column_name
    UNION ALL SELECT 'products', unnest(['product_name', 'category'])
)
SELECT table_name, column_name, count(load_date) AS row_count, count(load_date) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') != '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_rows,
    count(DISTINCT value) AS distinct_values, count(DISTINCT lower(trim(value, ' '))) AS distinct_folded,
    max(length(value))::INTEGER AS max_length
FROM attributes LEFT JOIN cells USING (column_name)
GROUP BY ALL
