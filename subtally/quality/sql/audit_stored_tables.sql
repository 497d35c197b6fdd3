WITH cells AS ($stored_cells), keys AS ($stored_keys), checked AS (
    SELECT table_name, column_name, 'required' AS rule, is_row AND value IS NULL AS is_broken
    FROM cells WHERE need <> 'optional'
    UNION ALL
    SELECT table_name, column_name, 'max_length', length(value) > longest
    FROM cells WHERE longest IS NOT NULL
    UNION ALL
    SELECT table_name, column_name, 'allowed_values', NOT list_contains(allowed, value)
    FROM cells WHERE allowed IS NOT NULL
    UNION ALL
    SELECT table_name, column_name, 'valid_json', NOT json_valid(value)
    FROM cells WHERE kind = 'json'
    UNION ALL
    SELECT table_name, column_name, 'unique',
           count(value) OVER (PARTITION BY table_name, column_name, value) > 1
    FROM cells
    WHERE column_name IN ('id', 'email') OR (table_name = 'plans' AND column_name = 'name')
    UNION ALL
    SELECT table_name, column_name, 'foreign_key', value IS NOT NULL AND NOT EXISTS (
               FROM keys
               WHERE keys.table_name = parent AND keys.column_name = 'id'
                 AND keys.value = cells.value
           )
    FROM cells WHERE parent IS NOT NULL
)
SELECT table_name, column_name, rule, count(*) FILTER (is_broken) AS violations
FROM checked
GROUP BY ALL
