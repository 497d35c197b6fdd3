-- Each pass settles one more generation of tables, using the ids that the pass before it loaded.
WITH RECURSIVE fields AS (
    FROM $payload_fields WHERE op = 'insert'
), stored AS ($stored_keys), faults AS (
    SELECT record_id,
           CASE
               WHEN bool_or(problem IS NOT NULL) THEN 'bad_value'
               WHEN bool_or(is_lacking) THEN 'null_value'
               WHEN bool_or(is_disallowed) THEN 'bad_enum'
           END AS fault
    FROM fields GROUP BY record_id
), needs AS (
    SELECT record_id, parent, value FROM fields
    ANTI JOIN (SELECT table_name AS parent, value FROM stored WHERE column_name = 'id')
        USING (parent, value)
    WHERE parent IS NOT NULL AND value IS NOT NULL
), claims AS (
    SELECT record_id, table_name, column_name, value, stored.value IS NOT NULL AS is_taken
    FROM fields LEFT JOIN stored USING (table_name, column_name, value)
    WHERE value IS NOT NULL
      AND (column_name IN ('id', 'email') OR (table_name = 'plans' AND column_name = 'name'))
), passes AS (
    SELECT 0 AS pass, record_id, 'orphan' AS verdict FROM faults WHERE fault IS NULL
    UNION ALL (
        WITH arrived AS (
            SELECT table_name AS parent, value FROM passes JOIN claims USING (record_id)
            WHERE verdict = 'loaded' AND column_name = 'id'
        ), orphans AS (
            SELECT record_id FROM needs ANTI JOIN arrived USING (parent, value)
        ), losers AS (
            SELECT record_id
            FROM claims SEMI JOIN passes USING (record_id) ANTI JOIN orphans USING (record_id)
            QUALIFY is_taken
                 OR record_id > min(record_id) OVER (PARTITION BY table_name, column_name, value)
        )
        SELECT pass + 1, record_id,
               CASE
                   WHEN record_id IN (FROM orphans) THEN 'orphan'
                   WHEN record_id IN (FROM losers) THEN 'duplicate'
                   ELSE 'loaded'
               END
        FROM passes WHERE pass < 4
    )
)
SELECT record_id, table_name,
       if(
           table_name IN (SELECT table_name FROM $write_rules),
           coalesce(fault, verdict, 'malformed'),
           'unknown_table'
       ) AS outcome
FROM (SELECT DISTINCT record_id, table_name FROM inbound_records WHERE op = 'insert')
LEFT JOIN faults USING (record_id)
LEFT JOIN (FROM passes WHERE pass = 4) USING (record_id)
