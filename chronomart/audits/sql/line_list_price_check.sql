SELECT order_id, product_id, product_effective, quantity, unit_price, list_price,
    (quantity * (unit_price - list_price))::DECIMAL(28, 2) AS gap_amount
FROM source_sales
WHERE unit_price != list_price
