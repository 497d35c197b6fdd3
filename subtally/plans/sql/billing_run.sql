SELECT sha256(concat_ws('|', 'period invoice', subscription_id, period_start, period_end))[:32]
           ::UUID::VARCHAR AS id,
       subscription_id, customer_id, amount, currency, 'unpaid' AS status,
       period_start, period_end, $as_of AS created_at
FROM $billing_schedule ANTI JOIN invoices USING (subscription_id, period_start, period_end)
