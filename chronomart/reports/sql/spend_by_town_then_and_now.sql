WITH placed AS (
    SELECT amount, unnest([earlier.town, today.town]) AS town, unnest([false, true]) AS is_now
    FROM kept_orders o
    JOIN customer_history earlier ON earlier.customer_id = o.customer_id
        AND earlier.effective_date <= o.order_date AND o.order_date < earlier.expiry_date
    JOIN customer_history today ON today.customer_id = o.customer_id AND today.is_active
)
SELECT town, count(*) FILTER (NOT is_now) AS orders_then, count(*) FILTER (is_now) AS orders_now,
    coalesce(sum(amount) FILTER (NOT is_now), 0)::DECIMAL(28, 2) AS spend_then,
    coalesce(sum(amount) FILTER (is_now), 0)::DECIMAL(28, 2) AS spend_now
FROM placed
GROUP BY ALL
