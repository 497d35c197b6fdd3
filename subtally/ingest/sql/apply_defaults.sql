WITH records AS (
    SELECT record_id,
           map_from_entries(list((column_name, if(kind = 'text', value, sound_value)))) AS sent,
           coalesce(list(column_name) FILTER (need = 'default' AND NOT is_sent), []) AS omitted
    FROM $payload_fields
    WHERE op = 'insert' AND table_name = 'invoices'
    GROUP BY record_id
)
SELECT record_id,
       if('id' IN omitted, sha256('inbound record|' || record_id)[:32]::UUID::VARCHAR, sent['id'])
           AS id,
       sent['subscription_id'] AS subscription_id,
       sent['customer_id'] AS customer_id,
       sent['amount']::DECIMAL(10, 2) AS amount,
       if('currency' IN omitted, 'ZAR', sent['currency']) AS currency,
       if('status' IN omitted, 'unpaid', sent['status']) AS status,
       sent['period_start']::DATE AS period_start,
       sent['period_end']::DATE AS period_end,
       sent['paid_at']::TIMESTAMPTZ AS paid_at,
       if('created_at' IN omitted, $as_of, sent['created_at']::TIMESTAMPTZ) AS created_at,
       len(omitted)::INTEGER AS defaults_used
FROM records
