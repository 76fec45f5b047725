SELECT coalesce(s.order_year, 'ALL') AS order_year, coalesce(s.tier, 'ALL') AS tier,
    coalesce(s.category_label, 'ALL') AS category, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS revenue
FROM sales s
GROUP BY CUBE (s.order_year, s.tier, s.category_label)
HAVING count(*) > 0
