WITH cancellations AS (
    SELECT *, customer_id IN (SELECT customer_id FROM invoices WHERE status = 'unpaid') AS owes
    FROM subscriptions
    WHERE cancelled_at IS NOT NULL
)
SELECT id AS subscription_id, customer_id,
       if(owes, 'involuntary', 'voluntary') AS reason, if(owes, 'payment_failure', NULL) AS cause
FROM cancellations
