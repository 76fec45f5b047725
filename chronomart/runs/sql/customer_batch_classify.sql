WITH stored AS (
    SELECT * FROM loaded_customers WHERE load_date < '2025-05-31'
    QUALIFY effective_date = max(effective_date) OVER (PARTITION BY customer_id)
)
SELECT s.customer_id, s.last_updated, c.effective_date AS current_effective,
    CASE WHEN s.last_updated IS NULL THEN 'invalid'
        WHEN c.customer_id IS NULL THEN 'new'
        WHEN s.last_updated <= c.effective_date THEN 'stale'
        WHEN (s.first_name, s.last_name, s.email, s.address, s.membership_tier) IS NOT DISTINCT FROM
            (c.first_name, c.last_name, c.email, c.address, c.membership_tier) THEN 'unchanged'
        ELSE 'changed' END AS verdict
FROM staging_customers s LEFT JOIN stored c ON c.customer_id = s.customer_id
WHERE s.load_date = '2025-05-31'
