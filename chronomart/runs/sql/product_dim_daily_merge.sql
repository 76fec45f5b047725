SELECT if(load_date = '2025-05-31', 'opened', 'closed') AS action, *
FROM loaded_products
QUALIFY '2025-05-31' IN (load_date, lead(load_date) OVER (PARTITION BY product_id ORDER BY effective_date))
