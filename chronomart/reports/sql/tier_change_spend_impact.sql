SELECT m.customer_id, effective_date AS changed_at, previous_tier AS from_tier, tier AS to_tier,
    count(*) FILTER (order_date < effective_date) AS orders_before,
    count(*) FILTER (order_date >= effective_date) AS orders_after,
    coalesce(sum(amount) FILTER (order_date < effective_date), 0)::DECIMAL(28, 2) AS spend_before,
    coalesce(sum(amount) FILTER (order_date >= effective_date), 0)::DECIMAL(28, 2) AS spend_after
FROM tier_spells m
LEFT JOIN kept_orders o ON o.customer_id = m.customer_id
    AND order_date >= effective_date - 2592000000 AND order_date < effective_date + 2592000000
WHERE previous_tier IS NOT NULL
GROUP BY ALL
