WITH earlier AS (
    SELECT * FROM staging_products WHERE last_updated IS NOT NULL AND load_date < '2025-05-31'
    QUALIFY row_number() OVER (
        PARTITION BY product_id, last_updated
        ORDER BY load_date DESC, product_name DESC, category DESC, price DESC) = 1
),
active AS (
    SELECT * FROM earlier QUALIFY last_updated = max(last_updated) OVER (PARTITION BY product_id)
),
opened AS (
    SELECT d.* FROM daily_products d LEFT JOIN active a ON a.product_id = d.product_id
    WHERE d.load_date = '2025-05-31' AND (a.product_id IS NULL OR d.last_updated > a.last_updated
        AND (d.product_name, d.category, d.price) IS DISTINCT FROM (a.product_name, a.category, a.price))
)
SELECT product_id, product_name, category, price, last_updated AS effective_date,
    lead(last_updated, 1, 253402214400000) OVER member AS expiry_date,
    lead(last_updated) OVER member IS NULL AS is_active, load_date
FROM (FROM earlier UNION ALL FROM opened)
WINDOW member AS (PARTITION BY product_id ORDER BY last_updated)
