WITH offered AS (
    FROM $payload_fields WHERE op = 'insert' AND value IS NOT NULL
), known AS (
    SELECT table_name AS parent, value FROM $stored_keys WHERE column_name = 'id'
    UNION
    SELECT table_name, value FROM offered WHERE column_name = 'id'
)
SELECT record_id, table_name, column_name, value
FROM offered ANTI JOIN known USING (parent, value)
WHERE parent IS NOT NULL
