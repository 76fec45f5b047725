WITH days AS (
    SELECT unnest(generate_series(min(load_date)::DATE, max(load_date)::DATE, INTERVAL 1 DAY))::DATE::VARCHAR
        AS load_date
    FROM staged_rows
)
SELECT load_date, count(*) FILTER (table_name = 'customers') AS customer_rows,
    count(*) FILTER (table_name = 'products') AS product_rows, count(*) FILTER (table_name = 'orders') AS order_rows,
    count(*) FILTER (table_name = 'order_details') AS line_rows,
    count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
    CASE count(DISTINCT table_name) WHEN 0 THEN 'missing' WHEN 4 THEN 'complete' ELSE 'partial' END AS status
FROM days LEFT JOIN staged_rows USING (load_date)
GROUP BY load_date
