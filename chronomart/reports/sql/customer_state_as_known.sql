WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY last_updated DESC, load_date DESC, first_name DESC, last_name DESC, email DESC, address DESC,
            membership_tier DESC) AS position
    FROM staging_customers WHERE last_updated < epoch_ms(TIMESTAMP '2025-05-01')
),
known AS (
    SELECT * FROM ranked WHERE load_date <= '2025-04-30'
    QUALIFY position = min(position) OVER (PARTITION BY customer_id)
)
SELECT customer_id, k.last_updated AS known_effective, k.membership_tier AS known_tier, k.address AS known_address,
    f.last_updated AS final_effective, f.membership_tier AS final_tier, f.address AS final_address,
    (k.last_updated, k.membership_tier, k.address) IS DISTINCT FROM (f.last_updated, f.membership_tier, f.address)
        AS restated
FROM (FROM ranked WHERE position = 1) f LEFT JOIN known k USING (customer_id)
