WITH arrivals AS (
    SELECT table_name, (min(load_date)::DATE - epoch_ms(check_value)::DATE)::INTEGER AS delay_days
    FROM staged_rows
    WHERE table_name != 'order_details' AND check_value IS NOT NULL
    GROUP BY table_name, id, check_value
    HAVING min(load_date) > '2025-03-01'
)
SELECT DISTINCT table_name, delay_days, count(*) OVER (PARTITION BY table_name, delay_days) AS event_count,
    cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS cumulative_share
FROM arrivals
