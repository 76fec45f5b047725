SELECT order_year, s.category_label AS category_then, p.category_label AS category_now, count(*) AS line_count,
    count(DISTINCT product_id) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS revenue
FROM sales s JOIN (FROM product_history WHERE is_active) p USING (product_id)
GROUP BY ALL
