SELECT * REPLACE (253402214400000 AS expiry_date, true AS is_active)
FROM loaded_customers
WHERE load_date = '2025-03-01'
