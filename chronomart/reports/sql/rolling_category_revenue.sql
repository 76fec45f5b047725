WITH days AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS day FROM sales
),
daily AS (
    SELECT category_label, order_day AS sold, sum(line_amount) AS amount FROM sales GROUP BY ALL
)
SELECT category_label AS category, day AS order_day,
    coalesce(sum(amount) FILTER (sold = day), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(amount) FILTER (sold BETWEEN day - 6 AND day), 0)::DECIMAL(28, 2) AS revenue_7d,
    coalesce(sum(amount) FILTER (sold BETWEEN day - 27 AND day), 0)::DECIMAL(28, 2) AS revenue_28d,
    coalesce(sum(amount) FILTER (sold <= day AND year(sold) = year(day)), 0)::DECIMAL(28, 2) AS revenue_ytd
FROM daily, days
GROUP BY category_label, day
