SELECT product_id, product_name, category, price, effective_date, load_date
FROM product_history
WHERE is_active
