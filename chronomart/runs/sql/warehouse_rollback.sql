SELECT * FROM daily_facts WHERE load_date <= '2025-04-30'
QUALIFY load_date = max(load_date) OVER (PARTITION BY order_id, product_id)
