WITH claims AS (
    SELECT *, true AS is_stored FROM $stored_keys
    UNION ALL
    SELECT table_name, column_name, value, false
    FROM $payload_fields
    WHERE op = 'insert'
      AND (column_name IN ('id', 'email') OR (table_name = 'plans' AND column_name = 'name'))
)
SELECT table_name, column_name, value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS feed_records
FROM claims
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
