SELECT *, if(new_price > old_price, 'up', 'down') AS direction
FROM (
    SELECT product_id, effective_date AS changed_at, load_date,
        lag(price::DOUBLE::DECIMAL(12, 2)) OVER (PARTITION BY product_id ORDER BY effective_date) AS old_price,
        price::DOUBLE::DECIMAL(12, 2) AS new_price
    FROM loaded_products
)
WHERE old_price > 0 AND 5 * abs(new_price - old_price) >= old_price
