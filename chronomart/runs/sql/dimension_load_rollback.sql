SELECT product_id, product_name, category, price, effective_date,
    lead(effective_date, 1, 253402214400000) OVER member AS expiry_date,
    lead(effective_date) OVER member IS NULL AS is_active, load_date,
    lead(effective_date) OVER member IS NULL AND NOT p.is_active AS reopened
FROM loaded_products p
WHERE load_date <= '2025-04-30'
WINDOW member AS (PARTITION BY product_id ORDER BY effective_date)
