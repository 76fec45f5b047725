SELECT order_month, tier, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL
