SELECT sha256('payment|' || invoices.id)[:32]::UUID::VARCHAR AS id, invoices.id AS invoice_id,
       customer_id, amount, 'card' AS payment_method, 'succeeded' AS status, paid_at AS processed_at
FROM invoices
WHERE paid_at IS NOT NULL
