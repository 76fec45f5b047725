WITH facts AS (
    SELECT *, quantity * unit_price::DOUBLE::DECIMAL(12, 2) AS amount FROM daily_facts
    QUALIFY load_date = max(load_date) OVER (PARTITION BY order_id, product_id)
),
pointers AS (
    SELECT 'dim_customers' AS dimension, order_year, order_date, amount, expiry_date
    FROM facts f
    LEFT JOIN loaded_customers c ON c.customer_id = f.customer_id AND c.effective_date = customer_effective
    UNION ALL
    SELECT 'dim_products', order_year, order_date, amount, expiry_date
    FROM facts f
    LEFT JOIN loaded_products p ON p.product_id = f.product_id AND p.effective_date = product_effective
)
SELECT dimension, order_year, count(*) AS fact_rows, count(*) - count(expiry_date) AS dangling_rows,
    count(*) FILTER (order_date >= expiry_date) AS outdated_rows,
    coalesce(sum(amount) FILTER (order_date >= expiry_date), 0)::DECIMAL(28, 2) AS outdated_amount
FROM pointers
GROUP BY ALL
