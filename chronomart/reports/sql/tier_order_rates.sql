WITH periods AS (
    SELECT customer_id, tier, greatest(effective_date, epoch_ms(TIMESTAMP '2025-03-01')) AS since,
        least(expiry_date, epoch_ms(TIMESTAMP '2025-06-01')) AS until
    FROM customer_history
),
versions AS (
    SELECT p.*, count(order_id) AS orders, coalesce(sum(amount), 0) AS amount
    FROM periods p
    LEFT JOIN kept_orders o ON o.customer_id = p.customer_id AND since <= order_date AND order_date < until
    WHERE since < until
    GROUP BY ALL
)
SELECT tier, sum(until - since) / 86400000 AS member_days, sum(orders)::BIGINT AS order_count,
    sum(amount)::DECIMAL(28, 2) AS spend, order_count / member_days AS orders_per_day,
    spend / member_days AS spend_per_day
FROM versions
GROUP BY tier
