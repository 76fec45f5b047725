SELECT s.*, count(*) AS versions
FROM price_spells s
JOIN product_history h ON h.product_id = s.product_id
    AND s.effective_date <= h.effective_date AND h.effective_date < s.expiry_date
GROUP BY ALL
