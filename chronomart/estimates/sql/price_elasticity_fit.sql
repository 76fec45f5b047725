WITH centred AS (
    SELECT category, product_id, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM source_sales
    WHERE quantity > 0 AND unit_price > 0 AND product_effective IS NOT NULL
    WINDOW product AS (PARTITION BY category, product_id)
    QUALIFY count(DISTINCT unit_price) OVER product > 1
)
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY ALL
