SELECT *, (SELECT coalesce(max(surrogate_key), 0) FROM legacy_dim_customers)
    + row_number() OVER (ORDER BY customer_id, effective_date) AS surrogate_key
FROM (
    SELECT customer_id, effective_date FROM customer_history
    EXCEPT SELECT customer_id, effective_date FROM legacy_dim_customers
)
