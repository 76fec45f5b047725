WITH old_orders AS (
    SELECT * FROM daily_orders WHERE load_date < '2025-05-31'
    QUALIFY load_date = max(load_date) OVER (PARTITION BY order_id)
),
old_details AS (
    SELECT * FROM daily_lines WHERE load_date < '2025-05-31'
    QUALIFY load_date = max(load_date) OVER (PARTITION BY order_id, product_id)
),
both_sides AS (
    SELECT false AS is_new, epoch_ms(order_date)::DATE AS order_day, product_id, quantity,
        quantity * unit_price::DOUBLE::DECIMAL(12, 2) AS amount
    FROM old_details JOIN old_orders USING (order_id)
    UNION ALL
    SELECT true, order_day, product_id, quantity, line_amount FROM looked_up_lines
)
SELECT order_day, product_id,
    count(*) FILTER (NOT is_new) AS old_lines, count(*) FILTER (is_new) AS new_lines,
    coalesce(sum(quantity) FILTER (NOT is_new), 0)::BIGINT AS old_units,
    coalesce(sum(quantity) FILTER (is_new), 0)::BIGINT AS new_units,
    coalesce(sum(amount) FILTER (NOT is_new), 0)::DECIMAL(28, 2) AS old_revenue,
    coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(28, 2) AS new_revenue
FROM both_sides
WHERE order_day IS NOT NULL
GROUP BY order_day, product_id
HAVING old_lines != new_lines OR old_units != new_units OR old_revenue != new_revenue
