-- 1748822400000 is 2025-06-02 00:00 UTC.
WITH latest AS (
    SELECT *, greatest(1748822400000, effective_date + 1) AS synced_at FROM customer_history WHERE is_active
), versions AS (
    SELECT s.customer_id, s.first_name, s.last_name, s.email, s.address, s.membership_tier,
        CASE WHEN epoch_ms(s.last_updated) > l.effective_date OR s.last_updated IS NOT NULL AND l.customer_id IS NULL
            THEN epoch_ms(s.last_updated) ELSE coalesce(l.synced_at, 1748822400000) END AS effective_date,
        true AS is_new, NULL::BIGINT AS deleted_at
    FROM source_customers s LEFT JOIN latest l ON l.customer_id = s.customer_id
    WHERE l.customer_id IS NULL OR [s.first_name, s.last_name, s.email, s.address, s.membership_tier]
        IS DISTINCT FROM [l.first_name, l.last_name, l.email, l.address, l.membership_tier]
    UNION ALL
    SELECT customer_id, first_name, last_name, email, address, membership_tier, effective_date, false,
        CASE WHEN is_active AND customer_id NOT IN (SELECT customer_id FROM source_customers)
            THEN greatest(1748822400000, effective_date + 1) END
    FROM customer_history
)
SELECT customer_id, first_name, last_name, email, address, membership_tier, effective_date,
    coalesce(lead(effective_date) OVER member, deleted_at, 253402214400000) AS expiry_date,
    coalesce(lead(effective_date) OVER member, deleted_at) IS NULL AS is_active,
    CASE WHEN is_new THEN 'opened' WHEN lead(is_new) OVER member THEN 'closed'
        WHEN deleted_at IS NOT NULL THEN 'deleted' ELSE 'kept' END AS action
FROM versions
WINDOW member AS (PARTITION BY customer_id ORDER BY effective_date)
