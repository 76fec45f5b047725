WITH latest AS (
    SELECT * FROM staging_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY last_updated DESC, load_date DESC, first_name DESC, last_name DESC, email DESC, address DESC,
            membership_tier DESC) = 1
),
compared AS (
    SELECT s.customer_id AS source_id, l.customer_id AS staged_id,
        epoch_ms(s.last_updated) AS source_updated, l.last_updated AS staged_updated,
        concat_ws(',',
            if(s.first_name IS DISTINCT FROM l.first_name, 'first_name', NULL),
            if(s.last_name IS DISTINCT FROM l.last_name, 'last_name', NULL),
            if(s.email IS DISTINCT FROM l.email, 'email', NULL),
            if(s.address IS DISTINCT FROM l.address, 'address', NULL),
            if(s.membership_tier IS DISTINCT FROM l.membership_tier, 'membership_tier', NULL)) AS differing
    FROM source_customers s FULL JOIN latest l ON l.customer_id = s.customer_id
)
SELECT coalesce(source_id, staged_id) AS customer_id,
    CASE WHEN staged_id IS NULL THEN 'inserted' WHEN source_id IS NULL THEN 'deleted'
        WHEN source_updated > staged_updated OR source_updated IS NOT NULL AND staged_updated IS NULL THEN 'updated'
        WHEN differing != '' THEN 'silent' END AS change,
    if(source_id = staged_id, differing, NULL) AS changed_columns, source_updated, staged_updated
FROM compared
WHERE change IS NOT NULL
