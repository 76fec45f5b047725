WITH imported AS (
    SELECT * FROM legacy_dim_customers g
    WHERE effective_date IS NOT NULL AND NOT EXISTS (
        FROM kept_customers k WHERE k.customer_id = g.customer_id AND k.last_updated <= g.effective_date)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, effective_date
        ORDER BY surrogate_key DESC, first_name DESC, last_name DESC, email DESC, address DESC,
            membership_tier DESC) = 1
), extended AS (
    SELECT customer_id, first_name, last_name, email, address, membership_tier, effective_date,
        lead(effective_date, 1, 253402214400000) OVER member AS expiry_date,
        lead(effective_date) OVER member IS NULL AS is_active, origin
    FROM (SELECT *, 'legacy' AS origin FROM imported UNION ALL BY NAME SELECT *, 'staging' AS origin FROM customer_history)
    WINDOW member AS (PARTITION BY customer_id ORDER BY effective_date)
)
SELECT *, (
    SELECT count(*) FROM looked_up_lines l
    WHERE l.customer_id = v.customer_id AND l.product_effective IS NOT NULL
        AND v.effective_date <= l.order_date AND l.order_date < v.expiry_date) AS sale_count
FROM extended v
