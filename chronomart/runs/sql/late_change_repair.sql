WITH arrivals AS (
    SELECT * RENAME (last_updated AS effective_date) FROM staging_customers WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, last_updated
        ORDER BY load_date, first_name DESC, last_name DESC, email DESC, address DESC, membership_tier DESC) = 1
)
SELECT customer_id, effective_date, if(s.expiry_date IS NULL, 'inserted', 'shortened') AS action,
    a.load_date AS arrived_on, s.expiry_date AS old_expiry, h.expiry_date AS new_expiry, a.address, a.membership_tier
FROM arrivals a
JOIN customer_history h USING (customer_id, effective_date)
LEFT JOIN loaded_customers s USING (customer_id, effective_date)
WHERE s.expiry_date IS DISTINCT FROM h.expiry_date
