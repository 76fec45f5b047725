WITH matched AS (
    SELECT order_id, strftime(order_date, '%Y-%m') AS order_month, total_amount, count(surrogate_key) AS matches
    FROM source_orders o
    LEFT JOIN legacy_dim_customers d ON d.customer_id = o.customer_id
        AND effective_date <= epoch_ms(order_date) AND epoch_ms(order_date) < expiry_date
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, count(*) AS order_count, count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS single, count(*) FILTER (matches > 1) AS multiple,
    coalesce(sum(total_amount) FILTER (matches = 0), 0)::DECIMAL(28, 2) AS lost_amount,
    coalesce(sum(total_amount * (matches - 1)) FILTER (matches > 1), 0)::DECIMAL(28, 2) AS excess_amount
FROM matched
GROUP BY ALL
