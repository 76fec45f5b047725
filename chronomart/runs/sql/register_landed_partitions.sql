SELECT table_name, load_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(id) AS min_id, max(id) AS max_id
FROM staged_rows
GROUP BY ALL
