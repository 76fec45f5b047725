SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT customer_id, c.membership_tier AS current_tier, min(order_date) AS first_order,
        max(order_date) AS last_order, count(DISTINCT order_id) AS order_count,
        count(DISTINCT product_id) AS product_count, count(DISTINCT customer_effective) AS versions_used,
        coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM sales JOIN (FROM customer_history WHERE is_active) c USING (customer_id)
    GROUP BY ALL
)
