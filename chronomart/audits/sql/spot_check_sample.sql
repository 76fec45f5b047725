WITH drawn AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY sha256(id::VARCHAR))::INTEGER AS draw_no
    FROM source_rows WHERE table_name IN ('customers', 'products')
    QUALIFY draw_no <= if(table_name = 'customers', 50, 10)
)
SELECT if(table_name = 'customers', 'customer', 'product') AS kind, draw_no, id, d.check_value AS source_updated,
    max(s.check_value) AS staged_updated, count(DISTINCT s.check_value) AS staged_versions,
    coalesce(d.check_value = max(s.check_value), false) AS in_step
FROM drawn d LEFT JOIN staged_rows s USING (table_name, id)
GROUP BY table_name, draw_no, id, d.check_value
