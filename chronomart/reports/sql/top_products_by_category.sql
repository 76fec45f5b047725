WITH sold AS (
    SELECT order_month, category_label AS category, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM sales GROUP BY ALL
)
SELECT order_month, s.category,
    row_number() OVER (PARTITION BY order_month, s.category ORDER BY revenue DESC, product_id)::INTEGER AS place,
    product_id, product_name, units, revenue
FROM sold s JOIN (FROM product_history WHERE is_active) USING (product_id)
QUALIFY place <= 10
