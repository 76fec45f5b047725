WITH
-- The last landed copy of each version, header and line.
kept_customers AS (
    SELECT * FROM staging_customers WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, last_updated
        ORDER BY load_date DESC, first_name DESC, last_name DESC, email DESC, address DESC,
            membership_tier DESC) = 1
),
kept_products AS (
    SELECT * FROM staging_products WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, last_updated
        ORDER BY load_date DESC, product_name DESC, category DESC, price DESC) = 1
),
kept_orders AS (
    SELECT *, total_amount::DOUBLE::DECIMAL(12, 2) AS amount, epoch_ms(order_date)::DATE AS order_day
    FROM staging_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY load_date DESC, customer_id DESC, order_date DESC, total_amount DESC) = 1
),
kept_lines AS (
    SELECT *, unit_price::DOUBLE::DECIMAL(12, 2) AS charged_price,
        (quantity * charged_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS line_amount
    FROM staging_order_details
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY load_date DESC, quantity DESC, unit_price DESC) = 1
),

-- Full histories, late versions in their place. 253402214400000 is 9999-12-31.
customer_history AS (
    SELECT * RENAME (last_updated AS effective_date),
        lead(last_updated, 1, 253402214400000) OVER member AS expiry_date,
        lead(last_updated) OVER member IS NULL AS is_active,
        coalesce(nullif(lower(trim(membership_tier, ' ')), ''), 'unknown') AS tier,
        coalesce(nullif(lower(trim(regexp_extract(address, ',([^,]*)$', 1), ' ')), ''), 'unknown') AS town
    FROM kept_customers
    WINDOW member AS (PARTITION BY customer_id ORDER BY last_updated)
),
product_history AS (
    SELECT * RENAME (last_updated AS effective_date),
        lead(last_updated, 1, 253402214400000) OVER member AS expiry_date,
        lead(last_updated) OVER member IS NULL AS is_active,
        coalesce(nullif(lower(trim(category, ' ')), ''), 'unknown') AS category_label,
        price::DOUBLE::DECIMAL(12, 2) AS list_price
    FROM kept_products
    WINDOW member AS (PARTITION BY product_id ORDER BY last_updated)
),
price_spells AS (
    SELECT product_id, list_price AS price, lag(list_price) OVER member AS previous_price, effective_date,
        lead(effective_date, 1, 253402214400000) OVER member AS expiry_date,
        lead(effective_date) OVER member IS NULL AS is_active
    FROM (
        SELECT * FROM product_history
        QUALIFY [list_price] IS DISTINCT FROM
            lag([list_price]) OVER (PARTITION BY product_id ORDER BY effective_date))
    WINDOW member AS (PARTITION BY product_id ORDER BY effective_date)
),
tier_spells AS (
    SELECT customer_id, effective_date, tier,
        lag(tier) OVER (PARTITION BY customer_id ORDER BY effective_date) AS previous_tier
    FROM customer_history
    QUALIFY tier IS DISTINCT FROM previous_tier
),

-- Lines that have a header, with the versions at order time; a sale has both.
looked_up_lines AS (
    SELECT l.order_id, l.product_id, o.customer_id,
        c.effective_date AS customer_effective, p.effective_date AS product_effective,
        o.order_date, l.quantity, l.unit_price, o.total_amount,
        coalesce(year(o.order_day)::VARCHAR, 'unknown') AS order_year,
        strftime(o.order_day, '%Y-%m') AS order_month, o.order_day, l.charged_price, l.line_amount,
        greatest(l.load_date, o.load_date) AS load_date,
        c.membership_tier, c.tier, c.address, p.product_name, p.category, p.category_label, p.list_price
    FROM kept_lines l
    JOIN kept_orders o ON o.order_id = l.order_id
    LEFT JOIN customer_history c ON c.customer_id = o.customer_id
        AND c.effective_date <= o.order_date AND o.order_date < c.expiry_date
    LEFT JOIN product_history p ON p.product_id = l.product_id
        AND p.effective_date <= o.order_date AND o.order_date < p.expiry_date
),
sales AS (
    SELECT * FROM looked_up_lines WHERE customer_effective IS NOT NULL AND product_effective IS NOT NULL
),
source_sales AS (
    SELECT l.*, o.customer_id, o.order_date, p.effective_date AS product_effective, p.list_price,
        coalesce(p.category_label, 'unknown') AS category
    FROM source_order_details l
    JOIN source_orders o ON o.order_id = l.order_id
    LEFT JOIN product_history p ON p.product_id = l.product_id
        AND p.effective_date <= epoch_ms(o.order_date) AND epoch_ms(o.order_date) < p.expiry_date
),

-- The dimensions and each day's facts, as one load per date leaves them.
daily_customers AS (
    SELECT * FROM staging_customers WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, load_date
        ORDER BY last_updated DESC, first_name DESC, last_name DESC, email DESC, address DESC,
            membership_tier DESC) = 1
),
daily_products AS (
    SELECT * FROM staging_products WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, load_date
        ORDER BY last_updated DESC, product_name DESC, category DESC, price DESC) = 1
),
loaded_customers AS (
    SELECT * EXCLUDE (load_date) RENAME (last_updated AS effective_date),
        lead(last_updated, 1, 253402214400000) OVER member AS expiry_date,
        lead(last_updated) OVER member IS NULL AS is_active, load_date
    FROM daily_customers d
    WHERE NOT EXISTS (
        FROM daily_customers e
        WHERE e.customer_id = d.customer_id AND e.load_date < d.load_date AND e.last_updated >= d.last_updated)
    WINDOW member AS (PARTITION BY customer_id ORDER BY last_updated)
),
loaded_products AS (
    SELECT * EXCLUDE (load_date) RENAME (last_updated AS effective_date),
        lead(last_updated, 1, 253402214400000) OVER member AS expiry_date,
        lead(last_updated) OVER member IS NULL AS is_active, load_date
    FROM daily_products d
    WHERE NOT EXISTS (
        FROM daily_products e
        WHERE e.product_id = d.product_id AND e.load_date < d.load_date AND e.last_updated >= d.last_updated)
    WINDOW member AS (PARTITION BY product_id ORDER BY last_updated)
),
daily_orders AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id, load_date ORDER BY customer_id DESC, order_date DESC, total_amount DESC) = 1
),
daily_lines AS (
    SELECT * FROM staging_order_details
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id, load_date ORDER BY quantity DESC, unit_price DESC) = 1
),
daily_facts AS (
    SELECT * FROM (
        SELECT l.order_id, l.product_id, o.customer_id,
            (SELECT max(c.effective_date) FROM loaded_customers c
             WHERE c.customer_id = o.customer_id AND c.effective_date <= o.order_date
                AND c.load_date <= o.load_date) AS customer_effective,
            (SELECT max(p.effective_date) FROM loaded_products p
             WHERE p.product_id = l.product_id AND p.effective_date <= o.order_date
                AND p.load_date <= o.load_date) AS product_effective,
            o.order_date, l.quantity, l.unit_price, o.total_amount,
            year(epoch_ms(o.order_date))::VARCHAR AS order_year, o.load_date
        FROM daily_lines l
        JOIN daily_orders o ON o.order_id = l.order_id AND o.load_date = l.load_date)
    WHERE customer_effective IS NOT NULL AND product_effective IS NOT NULL
),

-- The four tables in common columns, and the marks as numbers.
staged_rows AS (
    SELECT 'customers' AS table_name, load_date, customer_id AS id, NULL::BIGINT AS line_product_id,
        last_updated AS check_value, to_json(t)::VARCHAR AS whole_row
    FROM staging_customers t
    UNION ALL SELECT 'products', load_date, product_id, NULL, last_updated, to_json(t) FROM staging_products t
    UNION ALL SELECT 'orders', load_date, order_id, NULL, order_date, to_json(t) FROM staging_orders t
    UNION ALL SELECT 'order_details', load_date, order_id, product_id, order_id, to_json(t)
    FROM staging_order_details t
),
source_rows AS (
    SELECT 'customers' AS table_name, customer_id AS id, NULL::BIGINT AS line_product_id,
        epoch_ms(last_updated) AS check_value
    FROM source_customers
    UNION ALL SELECT 'products', product_id, NULL, epoch_ms(last_updated) FROM source_products
    UNION ALL SELECT 'orders', order_id, NULL, epoch_ms(order_date) FROM source_orders
    UNION ALL SELECT 'order_details', order_id, product_id, order_id FROM source_order_details
),
tables AS (SELECT unnest(['customers', 'products', 'orders', 'order_details']) AS table_name),
marks AS (
    SELECT table_name, coalesce(CASE table_name
        WHEN 'order_details' THEN try_cast(t.last_value AS BIGINT)
        ELSE epoch_ms(try_strptime(t.last_value, '%Y-%m-%d %H:%M:%S')) END, 0) AS mark
    FROM tables LEFT JOIN import_tracking t USING (table_name)
)
