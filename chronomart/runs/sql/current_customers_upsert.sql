SELECT customer_id, first_name, last_name, email, address, membership_tier, effective_date, load_date
FROM customer_history
WHERE is_active
