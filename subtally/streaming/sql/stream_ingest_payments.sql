SELECT record_id, sent['id'] AS sent_id,
       sent['invoice_id'] AS invoice_id, sent['customer_id'] AS customer_id,
       sent['amount']::DECIMAL(10, 2) AS amount,
       if(map_contains(sent, 'payment_method'), sent['payment_method'], 'card') AS payment_method,
       coalesce(sent['status'], 'succeeded') AS status,
       coalesce(sent['processed_at']::TIMESTAMPTZ, $as_of) AS processed_at
FROM $valid_records ANTI JOIN payments ON payments.id = sent['id']
WHERE op = 'insert' AND table_name = 'payments'
QUALIFY sent_id IS NULL OR record_id = min(record_id) OVER (PARTITION BY sent_id)
