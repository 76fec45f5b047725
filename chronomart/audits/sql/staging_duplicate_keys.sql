SELECT table_name, load_date, id, line_product_id, count(*) AS copies, count(DISTINCT whole_row) AS variants
FROM staged_rows
GROUP BY ALL
HAVING copies > 1
