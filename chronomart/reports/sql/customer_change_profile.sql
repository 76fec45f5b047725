WITH steps AS (
    SELECT customer_id, effective_date, effective_date - lag(effective_date) OVER member AS lasted,
        [first_name, last_name] IS DISTINCT FROM lag([first_name, last_name]) OVER member AS new_name,
        email IS DISTINCT FROM lag(email) OVER member AS new_email,
        address IS DISTINCT FROM lag(address) OVER member AS new_address,
        membership_tier IS DISTINCT FROM lag(membership_tier) OVER member AS new_tier
    FROM customer_history
    WINDOW member AS (PARTITION BY customer_id ORDER BY effective_date)
)
SELECT customer_id, count(*) AS versions, min(effective_date) AS first_effective,
    max(effective_date) AS last_effective, count(lasted) FILTER (new_name) AS name_changes,
    count(lasted) FILTER (new_email) AS email_changes, count(lasted) FILTER (new_address) AS address_changes,
    count(lasted) FILTER (new_tier) AS tier_changes,
    count(lasted) FILTER (NOT (new_name OR new_email OR new_address OR new_tier)) AS empty_changes,
    avg(lasted) / 86400000 AS mean_days, max(lasted) / 86400000 AS max_days
FROM steps
GROUP BY ALL
