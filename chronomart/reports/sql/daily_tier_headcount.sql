WITH held AS (
    SELECT day::DATE AS snapshot_day, tier, customer_id,
        bool_or(effective_date < epoch_ms(day) + 86400000 AND epoch_ms(day) + 86400000 <= expiry_date) AS today,
        bool_or(effective_date < epoch_ms(day) AND epoch_ms(day) <= expiry_date) AS day_before
    FROM customer_history, generate_series(DATE '2025-03-01', DATE '2025-05-31', INTERVAL 1 DAY) days (day)
    GROUP BY ALL
)
SELECT snapshot_day, tier, count(*) FILTER (today) AS members,
    count(*) FILTER (today AND NOT day_before) AS entered, count(*) FILTER (day_before AND NOT today) AS exited
FROM held
GROUP BY ALL
