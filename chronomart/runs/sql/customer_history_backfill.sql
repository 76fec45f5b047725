WITH changes AS (
    SELECT *, [first_name, last_name, email, address, membership_tier] AS state FROM kept_customers
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY last_updated)
)
SELECT customer_id, first_name, last_name, email, address, membership_tier, last_updated AS effective_date,
    lead(last_updated, 1, 253402214400000) OVER member AS expiry_date,
    lead(last_updated) OVER member IS NULL AS is_active, load_date
FROM changes
WINDOW member AS (PARTITION BY customer_id ORDER BY last_updated)
