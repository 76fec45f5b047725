SELECT as_of, product_id, product_name, category, price, effective_date, expiry_date
FROM (SELECT unnest(['2025-03-01', '2025-04-01', '2025-05-01', '2025-06-01'])::DATE AS as_of)
JOIN product_history ON effective_date <= epoch_ms(as_of) AND epoch_ms(as_of) < expiry_date
