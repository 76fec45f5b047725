WITH keyed AS (
    SELECT s.*, greatest(l.arrived, o.arrived) AS keyed_on
    FROM sales s
    JOIN (SELECT order_id, product_id, min(load_date) AS arrived FROM staging_order_details GROUP BY ALL) l
        USING (order_id, product_id)
    JOIN (SELECT order_id, min(load_date) AS arrived FROM staging_orders GROUP BY ALL) o USING (order_id)
),
compared AS (
    SELECT order_id, product_id, keyed_on,
        (SELECT max(last_updated) FROM staging_customers c WHERE c.customer_id = k.customer_id
            AND c.last_updated <= k.order_date AND c.load_date <= k.keyed_on) AS old_customer_effective,
        customer_effective AS new_customer_effective,
        (SELECT max(last_updated) FROM staging_products p WHERE p.product_id = k.product_id
            AND p.last_updated <= k.order_date AND p.load_date <= k.keyed_on) AS old_product_effective,
        product_effective AS new_product_effective
    FROM keyed k
)
SELECT *, if(old_customer_effective IS NULL OR old_product_effective IS NULL, 'insert', 'rekey') AS action
FROM compared
WHERE old_customer_effective IS DISTINCT FROM new_customer_effective
    OR old_product_effective IS DISTINCT FROM new_product_effective
