-- The records that keep every rule but uniqueness against the stored tables, with what they send.
SELECT record_id, fields.table_name, op,
       map_from_entries(list((fields.column_name, fields.value)) FILTER (is_sent)) AS sent
FROM $payload_fields AS fields
LEFT JOIN (SELECT table_name, value FROM $stored_keys WHERE column_name = 'id') AS stored
       ON stored.table_name = parent AND stored.value = fields.value
GROUP BY record_id, fields.table_name, op
HAVING NOT bool_or(
    problem IS NOT NULL OR is_lacking OR is_disallowed
    OR (parent IS NOT NULL AND fields.value IS NOT NULL AND stored.value IS NULL)
)
