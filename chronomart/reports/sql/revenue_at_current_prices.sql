WITH valued AS (
    SELECT order_month, line_amount, quantity * s.list_price AS earlier, quantity * p.list_price AS today,
        line_amount + earlier + today IS NOT NULL AS comparable
    FROM sales s JOIN (FROM product_history WHERE is_active) p USING (product_id)
)
SELECT order_month, count(*) AS line_count, count(*) FILTER (comparable) AS comparable_lines,
    coalesce(sum(line_amount) FILTER (comparable), 0)::DECIMAL(28, 2) AS charged,
    coalesce(sum(earlier) FILTER (comparable), 0)::DECIMAL(28, 2) AS at_list_then,
    coalesce(sum(today) FILTER (comparable), 0)::DECIMAL(28, 2) AS at_list_now
FROM valued
GROUP BY ALL
