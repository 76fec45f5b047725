SELECT * FROM daily_facts
QUALIFY load_date = max(load_date) OVER (PARTITION BY order_id, product_id)
