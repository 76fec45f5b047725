WITH monthly AS (
    SELECT product_id, date_trunc('month', order_day) AS month, coalesce(sum(quantity), 0) AS units,
        coalesce(sum(line_amount), 0) AS amount
    FROM sales GROUP BY ALL
),
shifted AS (
    SELECT product_id, month + INTERVAL 1 MONTH AS month, units AS old_units, amount AS old_amount FROM monthly
),
products AS (
    SELECT month, coalesce(amount, 0) AS now, coalesce(old_amount, 0) AS earlier,
        coalesce(units > 0 AND old_units > 0, false) AS continued,
        (old_amount * 100)::HUGEINT * (units - old_units) AS scaled,
        if(continued, sign(scaled) * ((2 * abs(scaled) + old_units) // (2 * old_units)), 0)::BIGINT * 0.01 AS volume
    FROM monthly FULL JOIN shifted USING (product_id, month)
)
SELECT strftime(month, '%Y-%m') AS order_month, sum(earlier)::DECIMAL(28, 2) AS previous_revenue,
    sum(now)::DECIMAL(28, 2) AS revenue, sum(volume)::DECIMAL(28, 2) AS volume_effect,
    sum(if(continued, now - earlier - volume, 0))::DECIMAL(28, 2) AS price_effect,
    sum(if(continued, 0, now - earlier))::DECIMAL(28, 2) AS assortment_effect
FROM products
WHERE month IN (SELECT month FROM monthly) AND month IN (SELECT month FROM shifted)
GROUP BY month
