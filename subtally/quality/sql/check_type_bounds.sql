SELECT record_id, table_name, column_name, problem, value
FROM $payload_fields
WHERE op = 'insert' AND problem IS NOT NULL
