WITH debts AS (
    SELECT invoices.id, invoices.customer_id, upper(currency) AS currency,
           epoch_us($as_of) - epoch_us(created_at + INTERVAL 12 DAYS) AS micros_overdue,
           any_value(invoices.amount)
           - coalesce(sum(payments.amount) FILTER (payments.status = 'succeeded'), 0) AS balance,
           count(*) FILTER (payments.status = 'failed') AS failures,
           max(processed_at) AS attempted_at
    FROM invoices LEFT JOIN payments ON invoice_id = invoices.id AND processed_at <= $as_of
    WHERE invoices.status = 'unpaid'
    GROUP BY ALL
)
SELECT customer_id, currency, count(*) AS overdue_invoices,
       sum(balance)::DECIMAL(18, 2) AS overdue_amount,
       max(micros_overdue) // 86400000000 AS days_overdue,
       sum(failures)::BIGINT AS failed_attempts, max(attempted_at) AS last_attempt_at,
       if(days_overdue < 30, 'reminder', if(days_overdue < 90, 'final_notice', 'write_off')) AS step
FROM debts
WHERE micros_overdue >= 0 AND balance > 0
GROUP BY customer_id, currency
