WITH dated_orders AS (
    SELECT customer_id, order_day, min(order_date) OVER (PARTITION BY customer_id) AS first_order
    FROM kept_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
counts AS (
    SELECT strftime(epoch_ms(first_order), '%Y-%m') AS cohort_month, coalesce(c.tier, 'unknown') AS tier,
        date_diff('month', epoch_ms(first_order)::DATE, order_day)::INTEGER AS months_since,
        count(DISTINCT o.customer_id) AS buyers
    FROM dated_orders o
    LEFT JOIN customer_history c ON c.customer_id = o.customer_id
        AND c.effective_date <= first_order AND first_order < c.expiry_date
    GROUP BY ALL
)
SELECT c.*, opening.buyers AS cohort_size, c.buyers / opening.buyers AS retention
FROM counts c JOIN (FROM counts WHERE months_since = 0) opening USING (cohort_month, tier)
