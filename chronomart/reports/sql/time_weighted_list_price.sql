WITH covered AS (
    SELECT product_id, strftime(month, '%Y-%m') AS price_month, list_price,
        least(expiry_date, epoch_ms(month + INTERVAL 1 MONTH)) - greatest(effective_date, epoch_ms(month)) AS ms
    FROM product_history, generate_series(DATE '2025-03-01', DATE '2025-05-01', INTERVAL 1 MONTH) months (month)
)
SELECT product_id, price_month, sum(ms)::BIGINT AS covered_ms, min(list_price) AS min_price,
    max(list_price) AS max_price, sum(list_price::DOUBLE * ms) / sum(ms) AS mean_price
FROM covered
WHERE ms > 0 AND list_price IS NOT NULL
GROUP BY ALL
