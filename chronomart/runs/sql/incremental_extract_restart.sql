SELECT table_name, id, line_product_id, check_value
FROM source_rows JOIN marks USING (table_name)
WHERE check_value > mark
