SELECT strftime(epoch_ms(effective_date), '%Y-%m') AS change_month, previous_tier AS from_tier, tier AS to_tier,
    count(*) AS moves, count(DISTINCT customer_id) AS customer_count, avg(held) / 86400000 AS mean_days_held
FROM (
    SELECT *, effective_date - lag(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS held
    FROM tier_spells
)
WHERE previous_tier IS NOT NULL
GROUP BY ALL
