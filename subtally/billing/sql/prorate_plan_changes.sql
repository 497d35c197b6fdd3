SELECT sha256('proration invoice|' || request_id)[:32]::UUID::VARCHAR AS id,
       subscription_id, customer_id, amount, 'ZAR' AS currency, 'paid' AS status,
       period_start, period_end, paid_at, $as_of AS created_at
FROM $plan_change_run
WHERE proration <> 0
