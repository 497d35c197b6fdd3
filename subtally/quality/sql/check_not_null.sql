SELECT table_name, column_name,
       count(record_id) AS records,
       count(*) FILTER (is_sent AND value IS NULL) AS explicit_nulls,
       count(*) FILTER (NOT is_sent AND rules.need = 'required') AS missing
FROM $write_rules AS rules
LEFT JOIN (FROM $payload_fields WHERE op = 'insert') USING (table_name, column_name)
WHERE rules.need <> 'optional'
GROUP BY ALL
