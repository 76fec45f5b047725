WITH RECURSIVE held AS (
    SELECT customer_id, instant, tier, lead(tier) OVER (PARTITION BY customer_id ORDER BY instant) AS next_tier
    FROM generate_series(DATE '2025-03-01', DATE '2025-06-01', INTERVAL 1 MONTH) instants (instant)
    JOIN customer_history ON effective_date < epoch_ms(instant) AND epoch_ms(instant) <= expiry_date
),
rates AS (
    SELECT tier, next_tier, count(*) / sum(count(*)) OVER (PARTITION BY tier) AS rate
    FROM held WHERE next_tier IS NOT NULL GROUP BY tier, next_tier
    UNION ALL
    SELECT tier, tier, (count(next_tier) = 0)::DOUBLE FROM held GROUP BY tier
),
mix (step, tier, expected_members) AS (
    SELECT 0, tier, (count(*) FILTER (instant = DATE '2025-06-01'))::DOUBLE FROM held GROUP BY tier
    UNION ALL
    SELECT step + 1, next_tier, sum(expected_members * rate)
    FROM mix JOIN rates USING (tier) WHERE step < 12 GROUP BY step, next_tier
)
SELECT * FROM mix
