SELECT table_name,
    CASE table_name WHEN 'order_details' THEN coalesce(max(check_value), 0)::VARCHAR
        ELSE strftime(epoch_ms(coalesce(max(check_value), 0)), '%Y-%m-%d %H:%M:%S') END AS last_value,
    '2025-03-01' AS last_load_date, count(id) AS staged_rows
FROM tables LEFT JOIN (FROM staged_rows WHERE load_date = '2025-03-01') USING (table_name)
GROUP BY table_name
