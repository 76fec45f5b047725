SELECT order_month, c.tier, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(line_amount) FILTER (s.tier != c.tier), 0)::DECIMAL(28, 2) AS moved_revenue
FROM sales s JOIN (FROM customer_history WHERE is_active) c USING (customer_id)
GROUP BY ALL
