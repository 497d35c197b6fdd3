WITH measured AS (
    SELECT *, length(if(column_name IN ('country', 'currency'), rtrim(value, ' '), value)) AS size
    FROM $stored_cells
)
SELECT table_name, column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND value IS NULL) AS null_count,
       (min(size) FILTER (kind IN ('text', 'json')))::INTEGER AS min_length,
       (max(size) FILTER (kind IN ('text', 'json')))::INTEGER AS max_length
FROM measured
GROUP BY ALL
