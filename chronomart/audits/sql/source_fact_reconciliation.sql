SELECT coalesce(strftime(s.order_date, '%Y-%m'), f.order_month, 'unknown') AS order_month,
    count(*) FILTER (f.order_id IS NULL) AS source_only, count(*) FILTER (s.order_id IS NULL) AS fact_only,
    count(s.order_id + f.order_id) FILTER (
        (s.quantity, s.unit_price) IS NOT DISTINCT FROM (f.quantity, f.charged_price)) AS agreeing,
    count(s.order_id + f.order_id) FILTER (
        (s.quantity, s.unit_price) IS DISTINCT FROM (f.quantity, f.charged_price)) AS differing,
    coalesce(sum(s.quantity * s.unit_price), 0)::DECIMAL(28, 2) AS source_revenue,
    coalesce(sum(f.line_amount), 0)::DECIMAL(28, 2) AS fact_revenue
FROM source_sales s FULL JOIN sales f ON f.order_id = s.order_id AND f.product_id = s.product_id
GROUP BY 1
