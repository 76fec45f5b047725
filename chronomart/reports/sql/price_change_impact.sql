WITH sold AS (
    SELECT p.*, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM price_spells p
    LEFT JOIN sales s ON s.product_id = p.product_id
        AND p.effective_date <= s.product_effective AND s.product_effective < p.expiry_date
    GROUP BY ALL
)
SELECT later.product_id, later.effective_date AS changed_at, earlier.effective_date AS old_since,
    if(later.is_active, NULL, later.expiry_date) AS new_until, earlier.price AS old_price, later.price AS new_price,
    earlier.units AS old_units, later.units AS new_units, earlier.revenue AS old_revenue, later.revenue AS new_revenue
FROM sold later
JOIN sold earlier ON earlier.product_id = later.product_id AND earlier.expiry_date = later.effective_date
