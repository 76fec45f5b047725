SELECT order_id, amount AS header_total, coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS lines_total,
    (amount - lines_total)::DECIMAL(28, 2) AS difference, count(product_id) AS line_count,
    CASE WHEN amount IS NULL THEN 'no_total' WHEN line_count = 0 THEN 'no_lines'
        WHEN amount = 0 THEN 'zero_total' ELSE 'differs' END AS reason
FROM kept_orders LEFT JOIN kept_lines USING (order_id)
GROUP BY order_id, amount
HAVING difference IS DISTINCT FROM 0
