WITH latest AS (
    SELECT * FROM staging_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY last_updated DESC, load_date DESC, product_name DESC, category DESC, price DESC) = 1
),
compared AS (
    SELECT s.product_id AS source_id, l.product_id AS staged_id,
        epoch_ms(s.last_updated) AS source_updated, l.last_updated AS staged_updated,
        concat_ws(',',
            if(s.product_name IS DISTINCT FROM l.product_name, 'product_name', NULL),
            if(s.category IS DISTINCT FROM l.category, 'category', NULL),
            if(s.price::DOUBLE::FLOAT IS DISTINCT FROM l.price, 'price', NULL)) AS differing
    FROM source_products s FULL JOIN latest l ON l.product_id = s.product_id
)
SELECT coalesce(source_id, staged_id) AS product_id,
    CASE WHEN staged_id IS NULL THEN 'inserted' WHEN source_id IS NULL THEN 'deleted'
        WHEN source_updated > staged_updated OR source_updated IS NOT NULL AND staged_updated IS NULL THEN 'updated'
        WHEN differing != '' THEN 'silent' END AS change,
    if(source_id = staged_id, differing, NULL) AS changed_columns, source_updated, staged_updated
FROM compared
WHERE change IS NOT NULL
