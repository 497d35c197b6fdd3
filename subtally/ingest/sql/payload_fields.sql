-- Every column of every distinct record that has a known table and a JSON object as payload.
WITH records AS (
    SELECT DISTINCT record_id, table_name, op, if(json_valid(payload), payload, NULL) AS document
    FROM inbound_records
), fields AS (
    SELECT * EXCLUDE (document),
           list_contains(json_keys(document), column_name) AS is_sent,
           document ->> ('/' || column_name) AS value
    FROM records JOIN $write_rules USING (table_name)
    WHERE json_type(document) = 'OBJECT'
)
SELECT *,
       CASE
           WHEN value IS NULL THEN NULL
           WHEN length(value) > longest THEN 'too_long'
           WHEN kind = 'json' AND NOT json_valid(value) THEN 'unreadable'
           WHEN kind = 'money' AND NOT regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')
               THEN 'unreadable'
           WHEN kind = 'money' AND (abs(TRY_CAST(value AS DECIMAL(38, 2))) < 100000000) IS NOT TRUE
               THEN 'out_of_range'
           WHEN kind = 'int' AND NOT regexp_full_match(value, '-?[0-9]+') THEN 'unreadable'
           WHEN kind = 'int' AND TRY_CAST(value AS INTEGER) IS NULL THEN 'out_of_range'
           WHEN kind IN ('date', 'timestamp') AND (
               NOT regexp_full_match(value[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               OR value[:4] = '0000'
               OR TRY_CAST(value[:10] AS DATE) IS NULL
               OR NOT regexp_full_match(value[11:], if(
                   kind = 'date',
                   '',
                   'T([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-5][0-9])'
               ))
           ) THEN 'unreadable'
       END AS problem,
       if(problem IS NULL, value, NULL) AS sound_value,
       value IS NULL AND need <> 'optional' AND (is_sent OR (need = 'required' AND op = 'insert'))
           AS is_lacking,
       (NOT list_contains(allowed, value)) IS TRUE AS is_disallowed
FROM fields
