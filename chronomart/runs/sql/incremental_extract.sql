WITH landed AS (
    SELECT m.table_name, mark, count(id) AS rows_landed, min(id) AS min_id, max(id) AS max_id,
        coalesce(greatest(
            max(s.check_value),
            (SELECT max(e.check_value) FROM staged_rows e WHERE e.table_name = m.table_name)), 0) AS reached
    FROM marks m LEFT JOIN source_rows s ON s.table_name = m.table_name AND s.check_value > m.mark
    GROUP BY m.table_name, mark
)
SELECT table_name,
    if(table_name = 'order_details', mark::VARCHAR, strftime(epoch_ms(mark), '%Y-%m-%d %H:%M:%S')) AS old_mark,
    rows_landed, min_id, max_id,
    if(table_name = 'order_details', reached::VARCHAR, strftime(epoch_ms(reached), '%Y-%m-%d %H:%M:%S')) AS new_mark,
    '2025-06-01' AS last_load_date
FROM landed
