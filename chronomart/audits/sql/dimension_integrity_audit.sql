WITH compared AS (
    SELECT *, effective_date < expiry_date AS filled, count(*) OVER (PARTITION BY surrogate_key) AS holders,
        max(expiry_date) OVER (
            PARTITION BY customer_id, effective_date < expiry_date ORDER BY effective_date, expiry_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM legacy_dim_customers
)
SELECT customer_id, count(*) AS row_count, count(*) FILTER (is_active) AS active_rows,
    count(*) FILTER (effective_date IS NULL) AS undated_rows, count(*) FILTER (NOT filled) AS empty_intervals,
    count(*) FILTER (holders > 1) AS shared_key_rows,
    count(*) FILTER (filled AND effective_date < reached) AS overlap_count,
    count(*) FILTER (filled AND effective_date > reached) AS gap_count,
    active_rows = 1 AND undated_rows + empty_intervals + shared_key_rows + overlap_count + gap_count = 0 AS sound
FROM compared
GROUP BY customer_id
