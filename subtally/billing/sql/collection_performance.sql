WITH charges AS (
    SELECT date_trunc('month', processed_at)::DATE AS month, upper(currency) AS currency,
           payment_method, payments.amount, payments.status = 'succeeded' AS kept,
           processed_at::DATE - created_at::DATE AS days
    FROM payments JOIN invoices ON invoices.id = invoice_id
    WHERE payments.status IN ('succeeded', 'refunded')
)
SELECT month, currency, payment_method,
       count(*) FILTER (kept) AS total_payments,
       coalesce(sum(amount) FILTER (kept), 0)::DECIMAL(18, 2) AS collected,
       count(*) FILTER (NOT kept) AS refunds,
       coalesce(sum(amount) FILTER (NOT kept), 0)::DECIMAL(18, 2) AS refunded,
       ((refunded * 100)::HUGEINT * 100000 // nullif((sum(amount) * 100)::HUGEINT, 0) * 0.001)
           ::DECIMAL(18, 2) AS refund_pct,
       (sum(days) FILTER (kept) * 100 // nullif(total_payments, 0) * 0.01)
           ::DECIMAL(18, 1) AS days_to_pay
FROM charges
GROUP BY month, currency, payment_method
