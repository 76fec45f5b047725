WITH kept AS (
    SELECT * FROM legacy_dim_customers WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, effective_date
        ORDER BY surrogate_key DESC, first_name DESC, last_name DESC, email DESC, address DESC,
            membership_tier DESC, expiry_date DESC, is_active DESC, load_date DESC) = 1
)
SELECT customer_id, first_name, last_name, email, address, membership_tier, effective_date,
    lead(effective_date, 1, 253402214400000) OVER member AS expiry_date,
    lead(effective_date) OVER member IS NULL AS is_active, load_date, surrogate_key AS old_key,
    row_number() OVER (PARTITION BY surrogate_key ORDER BY customer_id, effective_date) > 1 AS rekeyed
FROM kept
WINDOW member AS (PARTITION BY customer_id ORDER BY effective_date)
