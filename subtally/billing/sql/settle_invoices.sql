WITH tried AS (
    SELECT invoices.*, count(payments.id) AS attempts,
           min(processed_at) FILTER (payments.status = 'succeeded') AS collected_at
    FROM invoices LEFT JOIN payments ON invoice_id = invoices.id
    GROUP BY ALL
), decided AS (
    SELECT *, if(status = 'void', 'void', if(collected_at IS NULL, 'unpaid', 'paid')) AS verdict
    FROM tried
)
SELECT id, subscription_id, customer_id, amount, verdict AS status,
       if(verdict = 'void', decided.paid_at, collected_at) AS paid_at,
       attempts, verdict = 'unpaid' AS involuntary_churn
FROM decided
