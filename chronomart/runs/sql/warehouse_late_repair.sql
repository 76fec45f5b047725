WITH loaded AS (
    SELECT order_id, product_id, struct_pack(customer_id, customer_effective, product_effective, order_date,
        quantity, unit_price, total_amount, order_year) AS was
    FROM daily_facts QUALIFY load_date = max(load_date) OVER (PARTITION BY order_id, product_id)
), repaired AS (
    SELECT order_id, product_id, struct_pack(customer_id, customer_effective, product_effective, order_date,
        quantity, unit_price, total_amount, order_year) AS due
    FROM sales
)
SELECT order_id, product_id,
    CASE WHEN was IS NULL THEN 'inserted' WHEN due IS NULL THEN 'removed'
        WHEN was IS DISTINCT FROM due THEN 'restated' ELSE 'unchanged' END AS action,
    unnest(coalesce(due, was))
FROM loaded FULL JOIN repaired USING (order_id, product_id)
