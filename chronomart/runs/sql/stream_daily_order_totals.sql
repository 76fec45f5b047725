SELECT order_day, coalesce(c.tier, 'unknown') AS tier, count(*) AS order_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spend
FROM kept_orders o
LEFT JOIN customer_history c ON c.customer_id = o.customer_id
    AND c.effective_date <= o.order_date AND o.order_date < c.expiry_date
WHERE order_day IS NOT NULL
GROUP BY ALL
