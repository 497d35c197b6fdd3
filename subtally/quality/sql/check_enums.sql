SELECT record_id, table_name, column_name, value
FROM $payload_fields
WHERE op = 'insert' AND is_disallowed
