SELECT order_id, product_id, header_on, line_on,
    CASE WHEN header_on >= line_on THEN header_on WHEN header_on < line_on THEN line_on END AS paired_on,
    abs(line_on::DATE - header_on::DATE)::INTEGER AS wait_days,
    CASE WHEN header_on IS NULL THEN 'awaiting_header' WHEN line_on IS NULL THEN 'awaiting_lines'
        WHEN line_on > header_on THEN 'line_late' WHEN line_on < header_on THEN 'header_late'
        ELSE 'same_day' END AS status
FROM (SELECT order_id, min(load_date) AS header_on FROM staging_orders GROUP BY ALL)
FULL JOIN (SELECT order_id, product_id, min(load_date) AS line_on FROM staging_order_details GROUP BY ALL)
    USING (order_id)
