SELECT stage, count(product_id) AS versions, count(DISTINCT product_id) AS active_versions,
    count(DISTINCT product_id) AS products, max(effective_date) AS max_effective
FROM (VALUES ('before', '2025-05-30'), ('interrupted', '2025-05-30'), ('after', '2025-05-31')) s (stage, loaded)
LEFT JOIN loaded_products ON load_date <= loaded
GROUP BY stage
