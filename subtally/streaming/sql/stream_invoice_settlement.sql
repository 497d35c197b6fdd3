WITH claims AS (
    SELECT id, customer_id, amount, created_at + INTERVAL 12 DAYS AS deadline
    FROM invoices WHERE amount > 0 AND status <> 'void'
), matched AS (
    SELECT claims.id AS invoice_id, claims.customer_id, claims.amount, deadline,
           sum(if(status = 'succeeded', payments.amount, 0))::DECIMAL(18, 2) AS collected,
           count(*) FILTER (status = 'failed') AS failed_attempts
    FROM claims LEFT JOIN payments ON payments.invoice_id = claims.id AND processed_at <= deadline
    GROUP BY ALL
)
SELECT *, if(collected >= amount, 'settled', if(deadline <= $as_of, 'overdue', 'open')) AS state
FROM matched
