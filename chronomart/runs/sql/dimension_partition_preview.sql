SELECT * FROM loaded_customers WHERE load_date = '2025-05-31' ORDER BY customer_id LIMIT 10
