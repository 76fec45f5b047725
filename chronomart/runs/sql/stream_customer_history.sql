SELECT customer_id, first_name, last_name, email, address, membership_tier, effective_date, expiry_date,
    is_active, load_date
FROM customer_history
