WITH loads AS (
    SELECT table_name, load_date, max(check_value) AS batch_max FROM staged_rows GROUP BY ALL
),
marked AS (
    SELECT *, (SELECT greatest(0, max(e.batch_max)) FROM loads e
        WHERE e.table_name = l.table_name AND e.load_date < l.load_date) AS previous_mark
    FROM loads l
)
SELECT m.*, greatest(previous_mark, batch_max) AS mark, count(*) AS row_count,
    count(*) FILTER (check_value <= previous_mark) AS rows_behind,
    count(*) FILTER (check_value IS NULL) AS rows_unchecked
FROM marked m JOIN staged_rows USING (table_name, load_date)
GROUP BY ALL
