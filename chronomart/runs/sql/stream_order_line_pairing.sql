SELECT order_id, product_id, customer_id, order_date, quantity, unit_price, total_amount,
    o.load_date AS header_on, l.load_date AS line_on
FROM (SELECT DISTINCT * FROM staging_orders) o
JOIN (SELECT DISTINCT * FROM staging_order_details) l USING (order_id)
WHERE abs(o.load_date::DATE - l.load_date::DATE) <= 7
