WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(email, ' ')), '') AS email FROM staging_customers
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN holders a ON a.customer_id = r.other_id JOIN holders b ON b.email = a.email
)
SELECT customer_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size
FROM reached
GROUP BY ALL
