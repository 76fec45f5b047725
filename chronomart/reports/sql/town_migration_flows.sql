WITH flows AS (
    SELECT from_town, town AS to_town, count(*) AS moves, count(DISTINCT customer_id) AS customer_count
    FROM (
        SELECT *, lag(town) OVER (PARTITION BY customer_id ORDER BY effective_date) AS from_town
        FROM customer_history)
    WHERE from_town != town AND from_town != 'unknown' AND town != 'unknown'
    GROUP BY ALL
)
SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves
FROM flows f LEFT JOIN flows back ON back.from_town = f.to_town AND back.to_town = f.from_town
